"""A small edge-case catalogue with frequent ties, nulls, duplicates and malformed text.

All data is synthetic, including the deliberately corrupted lines and pages.
"""

import random
from datetime import datetime, timedelta

from tests.support import march_datetime, write_tables

MAX_INT = 2**31 - 1
LINKS = ["https://c/a"] * 6 + [
    "https://c/A",
    "https://c/a ",
    "http://c/b",
    "",
    "https://c/é",
]
LINKS += ["https://c/\uffee", "https://c/🚀", *(f"https://c/{n}" for n in range(6))]
CATEGORIES = ["tech"] * 5 + [
    "Tech",
    "music",
    "music",
    "",
    "unknown",
    "007",
    "a/b=c%20 é",
]
AUTHORS = ["Ann", "Ann", "Ann", "ann", "", "Zoë", "Bo "]
TEXTS = [
    "Big DATA",
    "database design",
    "İstanbul in data",
    "Café 🚀 100%",
    "a_b \\ c++",
    "",
    " ",
    ' padded, "quoted" ',
    "two\nlines",
    "windows\r\nline\r",
    "null",
    "\\N",
    "#hash",
    '"',
    "\ufeffmarked\ttab",
    "入門",
    "long " * 1200,
]
NUMBERS = [
    "1",
    "2",
    "2",
    "10",
    "10",
    " 12 ",
    "12.7",
    "-12.7",
    "+5",
    "0",
    "007",
    "4.5",
    "4.50",
]
INVALID_NUMBERS = [
    "1,234",
    "1e3",
    "",
    "free",
    "3000000000",
    "١٢٣",
    ".5",
    "5.",
    "5\n",
    "\t5",
    "NaN",
]
COUNTS = [0, 0, 1, 5, 5, 8, 200, 200, -3, MAX_INT, -MAX_INT - 1]
SCORES = [None, 0.0, 4.5, 4.5, 3.7, 5.0, 45.0, -1.0, 0.1, 1234567.891]
MONTHS = [
    None,
    "03/2023",
    "3/2023",
    "12/1999",
    "13/2023",
    "00/2021",
    "01/0000",
    "03/2023\n",
    "",
]

HEADER = "index,Title,Summary,Enrollment,Stars,Rating,Link"
CSV_HEADERS = [
    HEADER,
    "\ufeff" + HEADER,
    "INDEX, TITLE, SUMMARY, ENROLLMENT, STARS, RATING, LINK",
    'Link,"Rating",Stars,,Language,Language,Title,Title',
    HEADER + ",index",
    "",
    None,
]
CSV_LINES = [
    "1,Plain,Text,10,4.5,3,https://c/a",
    '2,"Comma, inside","Say ""hi""",20,4,5,https://c/0',
    '3, spaced ,back\\slash,"1,234",,"",https://c/1',
    '4,in"side,"ends with \\",7,4,1,https://c/a,extra,more',
    '5,Cut,"off in a quote, here',
    '6,Cut,"',
    '7,Cut,at,the,last,field,"',
    '8,"""",only a quote,1,2,3,https://c/2',
    "#9,Short",
    ",,,,,,",
    "",
    "   ",
    HEADER,
    '10,"' + 'long, ""text"" ' * 2000 + '",x,1,2,3,https://c/é',
]
JSON_LINES = [
    '{"index":1,"Title":"A \\"b\\" \\u00e9 \\ud83d\\ude80","Stars":4.5,"Link":"https://c/a"}',
    ' {"index":"2","Title":"","Summary":null,"title":"other case","Lessons":3,"Hours":2} ',
    '{"Title":"[not] 12 nested","Summary":{"a":[1,"x"]},"Rating":true,"Hours":2.5,"Tags":[]}',
    '{"Enrollment":-7,"Price":{"amount":1},"Paid":false,"Nothing":null,"Mixed":[1],"a.b":"1"}',
    '{"Mixed":{"b":1},"Summary":"ends with \\\\"}',
    "{}",
    '{"index":3,"Title":"cut o',
    '{"index":4} trailing',
    '{"index":5}{"index":6}',
    '{"index":7},{"index":8}',
    '[{"index":9}]',
    "{'index':10}",
    '{"index":011}',
    "null",
    "",
    "  ",
]
XML_LINES = [
    '<?xml version="1.0" encoding="UTF-8"?>',
    "<courses>",
    "<course><index>1</index><Title> A &amp; B&#x27;s </Title><Link>https://c/a</Link></course>",
    '  <course id="2"><Link>b</Link><Language>de</Language><index kind="n">2</index></course> ',
    "<course><Summary>a <![CDATA[<b> & c]]> d</Summary><Title/><Stars>  </Stars></course>",
    "<course><Title>first</Title><Title>second</Title><Stars/><Stars>4</Stars></course>",
    "<course><title>other case</title><Title>own case</Title><LINK>x</LINK></course>",
    "<course><Summary>with <b>bold</b> text</Summary><Extra><Title>deep</Title></Extra></course>",
    "<course><Title>null</Title><Summary>&lt;tag&gt;<!-- note --></Summary></course>",
    "<course/>",
    "<course><Title>bare & ampersand</Title></course>",
    "<course><Title>&nbsp;</Title></course>",
    "<course><Title>cut o",
    "<course><Title>crossed</Link></course>",
    "<course/><course></course>",
    "<course></course> trailing",
    "<course/> trailing/>",
    '<course note="a/>b" />',
    "<Course><Title>other name</Title></Course>",
    "",
    "</courses>",
]
PACKED_FIELDS = [
    "[Tag, 9 Reviews, 162 Students, 481 students, 2 Courses, 4.55 Rating, i.jpg, 4.5, (43 ratings),"
    " Ann, Last updated 3/2023]",
    "[, n/a, 99999999999, \n 1.234 \n, 2, 5 Rating, a,b, c.jpg, 4 5, (4 ratings), , 13/2023]",
    "[null, 1, 2, 3, 4, 10, null, , (5), Null, Last updated 123/2023 Last updated 13/2023]",
    "[" + ", ".join(["null"] * 11) + "]",
    "[Tag, 1, 2, 3, 4, 4.5, i.jpg, 4.5, (43 ratings), Ann, Last upd",
    "[Tag, 1, 2, 3, 4, 4.5, a,b,,c.jpg, 4.5, (43 ratings), Ann, Last updated 3/2023, twice,more]",
    "[Tag,1,2,3,4,4.5,a,b.jpg,4.5,(43 ratings),Ann,Last updated 3/2023]",
    "[too, few]",
    "[",
    "",
    None,
]
SEARCH_TERMS = [
    None,
    "",
    " ",
    "data",
    "data",
    " DATA ",
    "a",
    "ta",
    "ata",
    "%",
    "_",
    "\\",
]
SEARCH_TERMS += ["c++", "🚀", "é 🚀 1"]
SEARCH_TERMS += [
    "i̇st",
    "cafe",
    "入門",
    "big data",
    "data big",
    "long " * 80,
    "\n",
    "esign",
    "nothing",
]


def make_course_page(
    students="1,234 students", ratings="(56 ratings)", author="Ann", **overrides
):
    """Build the HTML for a valid course page. Keyword arguments override individual sections."""
    sections = {
        "start": "<!DOCTYPE html><html><head><title>A &amp; B</title></head><body>",
        "images": '<img src="/logo.svg"><img alt=\'a > b\' src="https://i/a,b.jpg?x=1&amp;y=2"/>',
        "menu": "<span>A</span><span></span><span>,</span><SPAN> </SPAN><span><span>B</span></span>"
        "<span>C</span>",
        "score": '<span class="ud-heading-sm star-rating-module--rating-number--2xeHu">4.6</span>',
        "count": f"<span>{ratings}</span>",
        "enrollment": f"<DIV CLASS='wide enrollment'><div></div>\n <b>{students}</b></DIV>",
        "author_link": '<a class="ud-btn ud-btn-large ud-btn-link ud-heading-md ud-text-sm '
        f'ud-instructor-links">{author}</a>',
        "updated": '<div class="last-update-date">Last updated 3/2023, twice</div>',
        "job": '<div class="ud-text-md instructor--instructor__job-title--3iHjg">Chef,cook</div>',
        "items": "".join(
            f'<li><div class="ud-block-list-item-content">{text}</li>'
            for text in (
                "Captions",
                "4.55 Rating",
                "2,004 Reviews",
                "16,327 Students",
                "3 Courses",
            )
        ),
        "end": '<p><a class="card related" href=/next>Next</a></body></html>',
    }
    return "\n".join((sections | overrides).values())


PAGES = [
    make_course_page(),
    make_course_page("77 students", "(5 ratings)", "Zoë, PhD"),
    make_course_page("١٢٣ students", "(1,050 ratings)", images="<img><img>"),
    make_course_page("99999999999", "(4 ratings)", ""),
    make_course_page(
        "12", start="<script>'<span>x</span>'</script><!-- <img src=old> -->"
    ),
    make_course_page("8", start="<span>Banner</span>"),
    make_course_page(
        score='<span class="ud-heading-sm star-rating-module--renamed">4.6</span>'
    ),
    make_course_page(images='<img src="only.svg">'),
    make_course_page()[:-150],
    make_course_page()[:300],
    "<html><title>One moment<p>1 < 2 &copy; </div></html> after",
    "",
    None,
]


def write_edge_case_tables(folder, seed=1):
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp():
        day = march_datetime(pick([1, 2, 3, 6, 7, 8, 10]), 0)
        return day + pick(
            [timedelta(0), timedelta(hours=2.5), timedelta(1, microseconds=-1)]
        )

    def add_random_delay(timestamp):
        return timestamp + timedelta(days=pick([0, 0, 0, 1, 4]))

    def random_number_string():
        return pick(NUMBERS * 4 + INVALID_NUMBERS + [str(MAX_INT), str(-MAX_INT - 1)])

    def make_export_row():
        numbers = {
            name: random_number_string()
            for name in ("course_index", "enrollment", "stars", "rating")
        }
        texts = {
            "title": pick(TEXTS[:3] * 6 + TEXTS),
            "summary": pick(TEXTS),
            "link": pick(LINKS),
        }
        return numbers | texts

    def with_nulls(row):
        return {
            name: None if rng.random() < 0.04 else value for name, value in row.items()
        }

    def random_counts(*names):
        return {name: pick([None, *COUNTS]) for name in names}

    def with_duplicates(rows):
        duplicated = (
            rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 4)
        )
        return rng.sample(duplicated, len(duplicated))

    def make_load(record_id):
        exported_at = random_timestamp()
        timestamps = {
            "exported_at": exported_at,
            "loaded_at": add_random_delay(exported_at),
        }
        return (
            with_nulls(make_export_row())
            | timestamps
            | {"record_id": record_id, "category": pick(CATEGORIES)}
        )

    def make_course():
        return {
            "course_index": pick([None, *range(12)]),
            "title": pick(TEXTS),
            "summary": pick(TEXTS),
            "enrollment": pick(COUNTS),
            "link": pick([*LINKS[:-2], *(f"https://old/{n}" for n in range(9))]),
            "category": pick(CATEGORIES),
            "author_name": pick(AUTHORS),
            "instructor_tag": pick(TEXTS),
            "img_url": pick([None, *TEXTS]),
            "written_course_rating": pick([0, 5, 5, 900, MAX_INT]),
            "last_modified": pick(MONTHS),
            "created_timestamp": random_timestamp(),
            **{
                name: pick(SCORES)
                for name in ("stars", "course_rating", "instructor_rating")
            },
            **random_counts(
                "rating", "latest_enroll", "total_courses", "total_students_author"
            ),
        }

    def make_change(change_id):
        changed_at = random_timestamp()
        return {
            "change_id": change_id,
            "link": pick([None, *LINKS, *(f"https://new/{n}" for n in range(15))]),
            "change_type": pick(
                ["insert", "update", "update", "delete"] * 3 + ["DELETE", None]
            ),
            "changed_at": changed_at,
            "received_at": add_random_delay(changed_at),
            "title": pick([None, *TEXTS]),
            "category": pick([None, *CATEGORIES]),
            "stars": pick(SCORES),
            **random_counts("enrollment", "rating"),
        }

    def make_profile():
        dates = [(2023, 9, 30), (2023, 10, 1), (2023, 12, 31), (2024, 1, 31)]
        keys = {
            "author_name": pick([*AUTHORS[:-1], "Cy"]),
            "observed_at": datetime(*pick(dates)),
        }
        metrics = random_counts("total_students_author", "total_courses")
        return (
            keys
            | metrics
            | {"instructor_rating": pick(SCORES), "instructor_tag": pick(TEXTS)}
        )

    def make_response(url, status=None, redirect_url=None):
        status = status or pick([200] * 14 + [None, 301, 302, 308, 404, 429, 503])
        redirect_url = redirect_url or pick([None, "https://elsewhere", *LINKS])
        response = {
            "http_status": status,
            "redirect_url": redirect_url,
            "html": pick(PAGES[:3] + PAGES),
        }
        return response | {"url": url, "fetched_at": random_timestamp()}

    pages = [make_response(pick(LINKS[:-2])) for _ in range(90)]
    pages += [
        make_response(f"hop{n * 7 % 41}", 301, f"hop{(n + 1) * 7 % 41}")
        for n in range(35)
    ]
    pages += [
        make_response(LINKS[-1], 307, "via"),
        make_response("via", 303, "end"),
        make_response("self", 308, "self"),
    ]
    pages += [
        make_response("end", 200) | {"html": PAGES[1]},
        make_response("x", 301, "y"),
        make_response("y", 301, "x"),
    ]
    small_category_courses = [
        {"category": "alone"},
        {"category": "twins"},
        {"category": "twins"},
    ]

    return write_tables(
        folder,
        course_sources=[
            {"source_name": "tech", "category": "tech", "division": "technology"},
            {"source_name": "müsic & more", "category": "music", "division": "unknown"},
            {"source_name": "silent", "category": "silent", "division": "technology"},
        ],
        landing_lines=_generate_landing_lines(rng, random_timestamp),
        course_assets=[
            {"file_name": name, "payload": payload}
            for name, payload in {
                "tech/résumé 1+1.TXT": b"same",
                "tech/a.b/no_extension": b"same",
                "tech/100%25 [x]{y}*?#.tar.gz": bytes(range(256)),
                "_hidden/.name": b"same",
                "at 12:30.": b"\n",
                "tech/empty.bin": b"",
            }.items()
        ],
        course_loads=with_duplicates(
            [make_load(n) for n in rng.sample(range(-5, 999), 400)]
        ),
        course_pages=rng.sample(pages, len(pages)),
        course_scrapes=[
            make_export_row() | {"enrollment": 3, "packed_data": p}
            for p in PACKED_FIELDS * 3
        ],
        courses=with_duplicates([make_course() for _ in range(150)])
        + [row | {"course_index": 1} for row in small_category_courses],
        course_changes=with_duplicates(
            [make_change(n) for n in rng.sample(range(999), 120)]
        )
        + [{"change_id": 1000, "link": None, "received_at": march_datetime(20)}],
        author_profiles=[make_profile() for _ in range(16)] + [{"author_name": None}],
        course_searches=with_duplicates(
            [{"search_id": n, "term": t} for n, t in enumerate(SEARCH_TERMS)]
        ),
        site_replies=[make_response(pick(LINKS[1:])) for _ in range(40)],
    )


def _generate_landing_lines(rng, random_timestamp):
    edge_case_lines = ["\t", '2,a,b,1,2,3,""""', '"a"x,b']
    course_lines = [
        f"{n},Title,Summary,{n * 9},4.5,20,{link}" for n, link in enumerate(LINKS)
    ]
    files = [
        ("csv", [header, *CSV_LINES, CSV_LINES[0], *edge_case_lines, *course_lines])
        for header in CSV_HEADERS
    ]
    files += [
        ("csv", [HEADER]),
        ("json", JSON_LINES),
        ("xml", XML_LINES),
        ("CSV", [HEADER, "1"]),
    ]
    rows = []
    for source in ("tech", "müsic & more", "Tech"):
        for file_index, (file_format, lines) in enumerate(files):
            file_metadata = {
                "file_name": f"{source}/_day 1/export+{file_index}%.{file_format}",
                "source_name": source,
                "file_format": file_format,
                "arrived_at": random_timestamp(),
            }
            numbered_lines = (
                (n, line) for n, line in enumerate(lines, 1) if line is not None
            )
            rows += [
                file_metadata | {"line_no": n, "raw_line": line}
                for n, line in numbered_lines
            ]
    return rng.sample(rows, len(rows))
