"""Generate a small synthetic corpus with a high rate of edge cases and malformed records.

Ids are sampled from small pools, so duplicates and conflicts are common. Page numbers and author keys include
negative values and large gaps, and ``seq`` does not follow the page order.
"""

import json
import random
from datetime import date, timedelta

from bibliomart.functions.ids import ID_PREFIX
from tests.building import NOON, to_api_record, page

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

TITLES = [
    *("On Tides", "on tides!", "ON  TIDES", "Ebb", "Émigré 𝒳", "émigré 𝒳"),
    *("?!", "   ", "", 'a "b"\nc\\', "é" * 5001),
]
YEARS = [
    None,
    INT_MIN,
    -5,
    0,
    1,
    1999,
    2005,
    2006,
    2019,
    2020,
    2020,
    2021,
    2021,
    2022,
    2031,
    10000,
    INT_MAX,
]
COUNTS = [0, 0, 0, 1, 2, 3, 5, 9, 10, 11, 40, -3, INT_MAX]
TYPES = [None, "", "article", "article", "book", "Book"]
NAMES = [None, "", "Ana Ito", "A. Ito", "Ito, Ana", "Bo Lund", "𝒳"]
COUNTRIES = [None, "", "XA", "XA", "XB", "xb", "XCD", "𝒳𝒴𝒵"]
DATES = [
    *(
        None,
        "",
        "2020",
        "2020-03",
        "2021-02-30",
        "0000-01-01",
        " 2020-3-4",
        "2020-3-4T10:00",
        "2020-3-4\n",
    ),
    *(
        "٢٠٢٠-٠٣-٠٤",
        "2020-3-4",
        "2020-03-04T10:00",
        "0001-01-01",
        "1582-10-10",
        "2011-12-31",
        "9999-12-31",
    ),
]
DAYS = [
    date(1900, 1, 1),
    date(1999, 5, 5),
    date(2005, 12, 31),
    date(2006, 1, 1),
    date(2015, 6, 1),
    date(2030, 1, 1),
]
PAGE_NUMBERS = [
    -(2**40),
    -70_000,
    -1,
    0,
    1,
    2,
    3,
    65_535,
    65_536,
    65_537,
    200_000,
    2**50,
]
MISTYPED_RECORDS = [
    *(
        None,
        7,
        "text",
        [],
        [{"id": "W1"}],
        json.dumps({"id": "W1", "title": "Only a string"}),
    ),
    *(
        {"id": "W1", "title": "Mistyped", **field}
        for field in [{"publication_year": "2020"}, {"cited_by_count": 1.5}]
    ),
    *(
        {"id": "W2", "title": "Mistyped", **field}
        for field in [{"concepts": [{"level": "0"}]}, {"authorships": {}}]
    ),
    {"id": "W3", "title": "Mistyped", "authorships": [{"institutions": ["I1"]}]},
]


class _CorpusGenerator(random.Random):
    def entity(self, prefix: str, pool_size: int) -> str:
        """Return a random id, skewed toward low numbers. One id sorts differently by code point than in UTF-16."""
        number = min(self.randrange(pool_size), self.randrange(pool_size))
        return prefix + {5: "￮", 6: "𝒳"}.get(number, str(number))

    def spelling(self, prefix: str, pool_size: int) -> str | None:
        short_id = self.entity(prefix, pool_size)
        valid_ids = [
            short_id,
            ID_PREFIX + short_id,
            f" {ID_PREFIX}x/{short_id}　\n",
            f"\t{short_id} ",
        ]
        malformed_ids = [
            None,
            "",
            "  ",
            f"{ID_PREFIX}{short_id}/",
            ID_PREFIX,
            short_id.lower(),
            f"http://catalog.example/{short_id}",
        ]
        return self.choice(valid_ids if self.random() < 0.88 else malformed_ids)

    def some(self, factory, max_size: int, null_rate: float) -> list | None:
        if self.random() < 0.08:
            return None
        return [
            None if self.random() < null_rate else factory()
            for _ in range(self.randint(0, max_size))
        ]

    def institution(self) -> dict:
        return {
            "id": self.spelling("I", 12),
            "display_name": self.choice(NAMES),
            "ror": self.choice([None, "r1", "r2"]),
            "country_code": self.choice(COUNTRIES),
            "type": self.choice(TYPES),
        }

    def authorship(self) -> dict:
        author = {"id": self.spelling("A", 30), "display_name": self.choice(NAMES)}
        return {
            "author": None if self.random() < 0.05 else author,
            "institutions": self.some(self.institution, 2, 0.04),
        }

    def concept(self) -> dict:
        return {
            "id": self.spelling("C", 18),
            "display_name": self.choice(NAMES),
            "level": self.choice([None, 0, 1]),
        }

    def record(self, seq: int) -> dict:
        return {
            "seq": seq,
            "batch_id": self.choice(PAGE_NUMBERS),
            "fetched_at": NOON + timedelta(minutes=self.randrange(600)),
            "id": self.spelling("W", 70),
            "title": self.choice([None, *TITLES]),
            "display_name": self.choice(NAMES),
            "publication_year": self.choice(YEARS),
            "publication_date": self.choice(DATES),
            "cited_by_count": self.choice([None, *COUNTS]),
            "type": self.choice(TYPES),
            "authorships": self.some(self.authorship, 5, 0.02),
            "concepts": self.some(self.concept, 4, 0.02),
            "referenced_works": self.some(lambda: self.spelling("W", 90), 8, 0.1),
        }

    def page(self, batch_id: int, records: list[dict]) -> dict:
        results = [
            {**to_api_record(raw), "unknown": {"id": 1}} for raw in records
        ] + self.sample(MISTYPED_RECORDS, 3)
        results.append({"id": self.randrange(3), "title": 42})
        self.shuffle(results)
        payload = {
            "results": results,
            "meta": {"next_cursor": self.choice([None, "", "*", "a", "b", "c"])},
        }
        body = json.dumps(
            payload, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        return page(batch_id, body, self.choice("stu"), self.choice("*ab"))

    def attempt(self, attempt_id: int) -> tuple:
        status = self.choice([200, 200, 200, 429, 500, 503, 502, 404, None])
        requested_at = NOON + timedelta(minutes=self.randrange(-200, 200))
        return (
            attempt_id,
            "s",
            "*",
            self.randint(5, 8),
            requested_at,
            status,
            None,
            self.choice([None, 3, 10, INT_MAX]),
        )

    def version(self, author_key: int) -> tuple:
        institution_id = self.choice(
            [None, self.entity("I", 12), self.entity("I", 12), self.entity("I", 4)]
        )
        validity = self.choice(DAYS), self.choice([None, *DAYS]), self.random() < 0.5
        return (
            author_key,
            self.entity("A", 22),
            self.choice(NAMES),
            institution_id,
            *validity,
        )

    def redelivered(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 5) + rows[:1] * 10
        return self.sample(rows, len(rows))


def generate_edge_case_corpus(seed: int = 0) -> dict[str, list]:
    rng = _CorpusGenerator(seed)
    records = [rng.record(seq) for seq in rng.sample(range(-500, 500), 220)]
    pages = [
        rng.page(batch_id, [raw for raw in records if raw["batch_id"] == batch_id])
        for batch_id in PAGE_NUMBERS
    ]
    unusable_bodies = [
        None,
        "",
        "[]",
        '{"error": "later"}',
        '{"results": {}}',
        '{"results": []}',
        '{"results": [1]} x',
    ]
    pages += [
        page(10 + i, body, "t", "c")
        for i, body in enumerate([*unusable_bodies, pages[0]["body"][:-40]])
    ]
    author_keys = (
        rng.sample(range(-40, 40), 45) + rng.sample(range(65_500, 65_580), 35) + [2**40]
    )

    def sample_distinct(factory, n_samples: int) -> list:
        return list(dict.fromkeys(factory() for _ in range(n_samples)))

    def make_delete_request(request_id: int) -> tuple:
        entity_type = rng.choice(
            ["work", "concept", "institution", "institution", "author_version", "Work"]
        )
        entity_id = rng.choice(
            [None, *(rng.entity(entity_type[0].upper(), size) for size in (6, 14, 50))]
        )
        return (
            request_id,
            entity_type,
            entity_id,
            rng.choice([None, 99, *author_keys]),
            NOON,
        )

    return {
        "raw_works": rng.redelivered(records),
        "work_pages": rng.redelivered(pages),
        "fetch_attempts": rng.redelivered(
            [rng.attempt(attempt_id) for attempt_id in range(90)]
        ),
        "delete_requests": [
            make_delete_request(request_id) for request_id in range(40)
        ],
        "dim_institutions": [
            (
                institution_id,
                rng.choice(NAMES[:3]),
                rng.choice([None, "r1", "r" * 256]),
                rng.choice(COUNTRIES),
                None,
            )
            for institution_id in sample_distinct(lambda: rng.entity("I", 8), 30)
            + ["I13"]
        ],
        "dim_authors": [rng.version(key) for key in author_keys],
        "dim_concepts": [
            (concept_id, rng.choice(NAMES[:4]), rng.choice([None, 0, 0, 1]))
            for concept_id in sample_distinct(lambda: rng.entity("C", 12), 40)
        ],
        "fact_works": [
            (
                work_id,
                rng.choice(TITLES),
                rng.choice(YEARS),
                rng.choice(COUNTS),
                rng.choice([*TYPES, "t" * 256]),
            )
            for work_id in sample_distinct(lambda: rng.entity("W", 40), 120)
        ],
        "bridge_work_authors": sample_distinct(
            lambda: (rng.entity("W", 48), rng.choice([99, *author_keys])), 220
        ),
        "bridge_work_concepts": sample_distinct(
            lambda: (rng.entity("W", 48), rng.entity("C", 15)), 150
        ),
        "bridge_work_citations": sample_distinct(
            lambda: (rng.entity("W", 48), rng.entity("W", 48)), 260
        ),
    }
