"""Test the token store and packing against direct tokenization and naive best-fit decreasing."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courselake.llm import packing, perfect_hash, queries
from courselake.llm.token_store import TokenStore, write_token_store
from courselake.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.samples import documents, make_edge_case_rows, generate_text
from tests.support import read_rows, values

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def ids_of(text, name=WORDS):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def expected_stored_rows(rows, name=WORDS):
    texts = dict(sorted(((k, t or "") for k, t in rows if k is not None), reverse=True))
    start = 0
    for doc_id in sorted(texts):
        ids = [*ids_of(texts[doc_id], name), 2]
        yield doc_id, start, len(ids), checksum(ids), ids
        start += len(ids)


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_contiguous_loads(placements):
    """Assert (sequence, offset, length) placements are contiguous and return the sorted sequence loads."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


def expected_pieces(rows, capacity):
    return Counter(
        (doc_id, start // capacity, start, len(piece), checksum(piece))
        for doc_id, text in rows
        for ids in [[*ids_of(text), 0]]
        for start in range(0, len(ids), capacity)
        for piece in [ids[start : start + capacity]]
    )


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, tokenizer_file(WORDS), 2)


TEXT_CHARACTERS = [*"aSsJéÉİıſßǅªµ.,!'<|> \n\x1c\xa0\u0301\u030cΣ漢7"]
TEXT_CHARACTERS += ["'s", "'RE", "<|endoftext|>", "endoftext"]
TEXTS = st.lists(
    st.sampled_from(TEXT_CHARACTERS) | st.characters(max_codepoint=0x24F)
).map("".join)


@settings(deadline=None, max_examples=500)
@given(texts=st.lists(TEXTS, max_size=8))
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [[*ids_of(text), 2] for text in texts]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 5, 8, 100, 50_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.arange(size, dtype=np.uint64) << 20
    pilots = perfect_hash.find_pilots(keys)[perfect_hash.bucket_indices(keys, size)]
    assert sorted(perfect_hash.slot_indices(keys, pilots, size)) == list(range(size))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        perfect_hash.find_pilots(np.array([7, 7], np.uint64))


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_token_store_round_trip(spark, tmp_path, configure, name):
    configure(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": 1 if name == WORDS else 7}
    )
    rows = [
        (3 * i, generate_text(i, i % 50)) for i in range(120)
    ] + make_edge_case_rows()
    store_dir = tmp_path / "a store"
    expected = list(expected_stored_rows(rows, name))
    docs = documents(spark, rows)
    write_token_store(docs, str(store_dir), tokenizer_file(name), 2, shard_bytes=40_000)
    store = TokenStore(spark, str(store_dir))
    assert sorted(map(tuple, store.fetch(docs).collect())) == expected
    keys_df = spark.createDataFrame(
        [(None,), (30,), *zip(range(30, 33))], "doc_id long"
    )
    assert values(store.fetch(keys_df), "doc_id") == [30]
    shards = [
        np.fromfile(store_dir / file, store.id_type)
        for file in values(store.shards, "file")
    ]
    assert np.concatenate(shards).tolist() == [
        token_id for row in expected for token_id in row[-1]
    ]
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(store_dir), tokenizer_file(name), 2)


def test_token_store_supports_large_ids_and_detects_truncated_shard(spark, tmp_path):
    docs = documents(spark, [(1, "one")])
    store = write_token_store(docs, str(tmp_path), tokenizer_file(WORDS), end_id=70_000)
    assert store.fetch(docs).first().ids == [*ids_of("one"), 70_000]
    (tmp_path / store.shards.first().file).write_bytes(b"cut")
    with pytest.raises(Exception, match="shorter than its index"):
        store.fetch(docs).collect()


def test_empty_token_store_returns_no_rows(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), str(tmp_path), tokenizer_file(WORDS), 2
    )
    assert store.fetch(documents(spark, [(1, "one")])).collect() == []


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 16), max_size=80), st.sampled_from([16, 17, 31, 50]))
def test_packing_plan_matches_best_fit_decreasing(lengths, capacity):
    ranks, placements = [], []
    for step in packing.best_fit_decreasing(Counter(lengths), capacity):
        for rank in range(step.first_rank, step.end_rank):
            sequence, slot = divmod(rank - step.first_rank, step.each)
            offset = step.used + slot * step.length
            placements.append((step.first_sequence + sequence, offset, step.length))
            ranks.append((step.length, rank))
    assert get_contiguous_loads(placements) == best_fit_loads(lengths, capacity)
    assert sorted(ranks) == sorted(
        (n, r) for n, c in Counter(lengths).items() for r in range(c)
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    counts = np.random.default_rng(0).integers(1, 10**9, 2048).tolist()
    assert (
        len(packing.best_fit_decreasing(dict(enumerate(counts, 1)), 2048)) < 10 * 2048
    )


def test_packs_and_assembles_edge_case_rows(spark, as_if_large):
    rows = [
        (doc_id, generate_text(doc_id % 40, doc_id % 40)) for doc_id in range(150)
    ] + make_edge_case_rows(5000)
    rows += [(200, "one " * 63), (201, "one " * 64)]
    pieces_df = packing.tokenize_into_pieces(
        documents(spark, rows), tokenizer_file(WORDS), 0, 64
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == expected_pieces(rows, 64)
    loads = get_contiguous_loads(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert loads == best_fit_loads([row.length for row in packed_rows], 64)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length] == row.ids
        for row in packed_rows
    )


def test_packing_handles_empty_input(spark):
    assert (
        packing.pack_pieces(queries.training_pieces(documents(spark, [])), 8).collect()
        == []
    )


def test_sample_corpus(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    stored_df = queries.stored_token_ids(spark, sample_dir)
    assert values(stored_df) == [row[:4] for row in expected_stored_rows(rows)]
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    assert Counter(row[:5] for row in packed_rows) == expected_pieces(rows, 2048)
    loads = get_contiguous_loads(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert loads == best_fit_loads([row.length for row in packed_rows], 2048)
