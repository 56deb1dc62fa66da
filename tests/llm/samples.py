"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random

import pyarrow as pa

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "block bucket cluster component_id end evidence fingerprint grade ids length offset part piece "
    "rank removed row row_key score secrets sequence_id shape shard start toxic unit _salt"
).split()

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wé zü ña".split()


def generate_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed, word_count):
    return " ".join(generate_words(seed, word_count))


def apply_random_edits(text, edit_count, seed=0):
    """Apply ``edit_count`` random word insertions, deletions or substitutions to the text."""
    rng, words = random.Random(seed), text.split()
    for pos in sorted(rng.sample(range(len(words)), edit_count), reverse=True):
        delete_count, insert_count = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[pos : pos + delete_count] = [f"x{seed}y{pos}"] * insert_count
    return " ".join(words)


def make_edge_case_rows(long_word_count=60_000):
    """Return rows with null, empty, blank or long texts and null, negative, huge or duplicate IDs."""
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (-2, "Één \x00 İ 𝒳 漢字かな é ΟΔΟΣ it's <|endoftext|> 1234"),
        (-1, generate_text("long", long_word_count)),
        (None, generate_text("nameless", 30)),
        (None, None),
        (9001, generate_text("twice", 30)),
        (9001, generate_text("twice", 30)),
        (9002, generate_text("one text", 30)),
        (9002, generate_text("another", 30)),
        (2**63 - 1, generate_text("twice", 30)),
        (9003, "z" * 20_000),
    ]


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame from (ID, text) rows, adding ``CONFLICTING_COLUMN_NAMES``."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        partitions
    )


def find_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component, by pairwise comparison."""
    roots = {}
    for root in sorted(nodes):
        stack = [] if root in roots else [root]
        roots.setdefault(root, root)
        while stack:
            node = stack.pop()
            neighbours = [
                other for other in nodes if other not in roots and has_edge(node, other)
            ]
            roots.update(dict.fromkeys(neighbours, root))
            stack += neighbours
    return roots
