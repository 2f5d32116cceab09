"""Small input tables that are as awkward as the inputs may be. All content is made up for the tests.

They have nulls wherever those are allowed, extreme numbers, copies of rows, ties between logs, clocks that run
against arrival order, one key with a third of the rows, and deliberately corrupted frames.
"""

import json
import random
from datetime import datetime, timedelta

from tests.models.wire import avro, encode_frame, varint
from tests.support import SCHEMAS, write_table

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

BUSY_ZOO, BUSY_ANIMAL = 4241, 3
ZOO_IDS = [
    0,
    1,
    -1,
    128,
    -129,
    40_000,
    2**23,
    INT_MIN,
    INT_MAX,
    2**33,
    -(2**41),
    2**50,
    LONG_MIN,
    LONG_MAX,
]
ANIMAL_IDS = [
    *range(12),
    63,
    64,
    65,
    128,
    256,
    8192,
    -1,
    -2,
    -65,
    INT_MIN,
    INT_MAX,
    2**40,
    LONG_MIN,
    LONG_MAX,
]
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "MiXed",
    "tab\tline\nquote\"'",
    "é",
    "é",
    "動物",
    "\U0001f992",
    "\0",
    "x" * 64,
]


def _long_fields(*names):
    return dict.fromkeys(names, "long")


def _record(name, fields):
    return {
        "type": "record",
        "name": name,
        "fields": [{"name": n, "type": dtype} for n, dtype in fields.items()],
    }


def _array_schema(items):
    return {"type": "array", "items": items}


_ANIMAL_FIELDS = _long_fields("animal_id", "zoo_id", "max_calories")
_WIDE_FIELDS = {
    **_long_fields("record_id", "fk_id1", "fk_id2", "fk_id3"),
    **{f"str{n}": "string" for n in range(1, 7)},
    **dict.fromkeys(["frs", "fts"], _array_schema("long")),
}
SUBJECTS = {
    "animals-key": {1: _long_fields("tag"), 2: _long_fields("animal_id")},
    "animals-value": {
        -3: _long_fields("max_calories", "zoo_id", "animal_id"),
        4: _long_fields("zoo_id", "animal_id"),
        300: _ANIMAL_FIELDS,
    },
    "food-key": {5: _long_fields("food_id")},
    "food-value": {
        6: _long_fields("food_id", "grams", "zoo_id", "calories"),
        7: _long_fields("zoo_id", "calories"),
        INT_MAX: _long_fields("food_id", "zoo_id", "calories"),
    },
    "fills-key": {
        2: _long_fields("animal_id"),
        8: _long_fields("animal_id", "zoo_id"),
        9: _long_fields("zoo_id", "animal_id"),
    },
    "fills-value": {1: _long_fields("tag"), 10: _long_fields("fill")},
    "outcomes-key": {5: _long_fields("food_id")},
    "outcomes-value": {
        11: _long_fields("food_id", "zoo_id", "calories", "animal_id"),
        12: _long_fields("food_id", "calories", "zoo_id", "animal_id", "fill"),
        13: _long_fields("food_id", "zoo_id", "calories", "animal_id", "fill"),
    },
    "status-key": {9: _long_fields("zoo_id", "animal_id")},
    "status-value": {10: _long_fields("fill")},
    "residents-key": {9: _long_fields("zoo_id", "animal_id")},
    "rosters-key": {14: _long_fields("zoo_id")},
    "rosters-value": {
        15: {"animals": _array_schema(_record("Animal", _ANIMAL_FIELDS))}
    },
    "wide-key": {16: {"record_key": "string"}},
    "wide-value": {17: _WIDE_FIELDS},
    "lists-key": {18: _long_fields("fk_id1")},
    "lists-value": {19: {"records": _array_schema(_record("Wide", _WIDE_FIELDS))}},
}


def build_registry_rows(subjects=SUBJECTS):
    return [
        (subject, schema_id, list(fields), json.dumps(_record("Record", fields)))
        for subject, versions in subjects.items()
        for schema_id, fields in versions.items()
    ]


class EdgeCaseRowGenerator(random.Random):
    """Generates random rows for each input table; ``seq`` is added separately by ``log``."""

    def sometimes(self, alternatives, default, probability=0.06):
        return self.choice(alternatives) if self.random() < probability else default

    def or_null(self, value):
        return self.sometimes([None], value, 0.04)

    def zoo(self):
        return self.sometimes([BUSY_ZOO], self.choice(ZOO_IDS), 0.4)

    def animal(self):
        return self.sometimes([BUSY_ANIMAL], self.choice(ANIMAL_IDS), 0.35)

    def calories(self):
        return self.sometimes(
            [0, -700, -40, 12_000, INT_MAX], self.randrange(1, 3000), 0.15
        )

    def cap(self):
        return self.sometimes(
            [0, -1, INT_MIN, INT_MAX], self.choice([2000, 9000, 30_000, 60_000])
        )

    def time(self):
        dst_gap_ts = datetime(2025, 3, 9, 2, 30)
        random_ts = datetime(2025, 2, 15) + timedelta(
            hours=self.randrange(1100), microseconds=self.choice([0, -1])
        )
        return self.sometimes([dst_gap_ts], random_ts, 0.2)

    def log(self, make_row, n_rows):
        """Generate shuffled rows with duplicates. All logs sample ``seq`` from one range, so some values tie."""
        rows = [
            (seq * 2**52, *make_row()) for seq in self.sample(range(-400, 800), n_rows)
        ]
        rows += self.sample(rows, n_rows // 10) + rows[:1] * (n_rows // 3)
        return self.sample(rows, len(rows))

    def parcel(self):
        zoo_id = self.sometimes([777], self.zoo(), 0.02)
        calories = self.sometimes([INT_MIN], self.calories(), 0.004)
        return (
            *map(self.or_null, (self.randrange(900), zoo_id, calories, self.time())),
            self.time(),
        )

    def animal_row(self):
        deleted = self.random() < 0.15
        record = self.or_null(self.zoo()), self.or_null(self.cap())
        record = self.sometimes([(None, None)], record, 0.8) if deleted else record
        return (
            self.or_null(self.animal()),
            deleted,
            *record,
            self.or_null(self.time()),
            self.time(),
        )

    def opening_fill(self):
        fill = self.sometimes(
            [None, None, 0, -50, INT_MAX, INT_MIN], self.randrange(9000), 0.3
        )
        return (
            self.sometimes([888], self.zoo()),
            self.animal(),
            fill,
            self.or_null(self.time()),
            self.randrange(8),
        )

    def past_outcome(self):
        amounts = [0, 100, 200, INT_MAX]
        animal_id = self.sometimes([-1], self.animal(), 0.3)
        parcel = self.randrange(2), self.zoo(), self.choice(amounts)
        return *parcel, animal_id, self.choice(amounts), self.or_null(self.time())

    def stored_roster(self, zoo_id):
        records = [
            (self.animal(), self.sometimes(ZOO_IDS, zoo_id), self.cap())
            for _ in range(self.choice([0, 3, 12]))
        ]
        records += [(5000 + self.randrange(3), zoo_id, self.cap()) for _ in records[:2]]
        animals = [self.or_null(tuple(map(self.or_null, record))) for record in records]
        return zoo_id, animals + animals[:2], self.or_null(self.time())

    def frame(self, subject):
        versions = SUBJECTS[subject]
        schema_id = self.sometimes(list(versions), max(versions), 0.3)
        generators = {
            "zoo_id": self.zoo,
            "animal_id": self.animal,
            "max_calories": self.cap,
        }
        values = [
            self.sometimes([2**45], generators.get(name, self.calories)(), 0.01)
            for name in versions[schema_id]
        ]
        valid = encode_frame(schema_id, *values)
        prefix = encode_frame(schema_id, *values[:-1])
        corrupted = [
            None,
            b"",
            valid[:4],
            valid[:5],
            valid[:-1],
            valid + b"\0",
            b"\1" + valid[1:],
            b"plain text",
        ]
        wrong_schema = [encode_frame(other_id, *values) for other_id in (14, 999, -999)]
        last_varints = [
            b"\x82\x80\0",
            *(b"\x80" * 9 + end for end in (b"\0", b"\1", b"\2", b"\x80\0")),
        ]
        return self.sometimes(
            corrupted + wrong_schema + [prefix + last for last in last_varints],
            valid,
            0.15,
        )

    def dumped_record(self):
        topic = self.choice(
            ["animals", "animals", "food", "food", "food", "fills", "outcomes"]
        )
        key = self.frame(f"{topic}-key")
        value = self.sometimes([None], self.frame(f"{topic}-value"), 0.1)
        position = self.sometimes([1, 2], 0, 0.3), 2**40 + self.randrange(300)
        return (
            self.sometimes(["Animals", "food ", ""], topic, 0.02),
            *position,
            self.or_null(self.time()),
            key,
            value,
        )

    def value_of(self, avro_type, name=""):
        """Encode a random value of an Avro type as another writer might, including multi-block arrays."""
        if avro_type == "string":
            return self.sometimes(
                [b"\2\xff", varint(2**40)], avro(self.choice(EDGE_CASE_STRINGS)), 0.004
            )
        if avro_type == "long":
            value = {"zoo_id": self.zoo, "animal_id": lambda: self.randrange(4)}.get(
                name, lambda: self.randrange(2)
            )()
            return self.sometimes(
                [b"\x82\0", varint(2**31), varint(INT_MIN)], varint(value), 0.02
            )
        if avro_type["type"] == "record":
            return b"".join(
                self.value_of(field["type"], field["name"])
                for field in avro_type["fields"]
            )
        blocks = []
        for count in self.choices([1, 3], k=self.randrange(3)):
            items = b"".join(self.value_of(avro_type["items"]) for _ in range(count))
            blocks.append(
                self.sometimes(
                    [varint(-count) + varint(len(items))], varint(count), 0.3
                )
                + items
            )
        return b"".join(blocks) + self.sometimes(
            [varint(LONG_MIN), varint(10**9)], b"\0", 0.01
        )

    def published_record(self):
        def make_frame(subject):
            schema_id = max(SUBJECTS[subject])
            frame = encode_frame(schema_id) + self.value_of(
                _record("Record", SUBJECTS[subject][schema_id])
            )
            return self.sometimes(
                [None, None, b"", frame[:-1], frame + b"\0", encode_frame(999, 1)],
                frame,
                0.1,
            )

        topic = self.choice(["rosters", "rosters", "status", "wide", "lists"])
        frames = make_frame(f"{topic}-key"), make_frame(f"{topic}-value")
        return (
            self.sometimes(["Rosters", "residents"], topic, 0.02),
            0,
            0,
            self.or_null(self.time()),
            *frames,
        )

    def wide_record(self):
        fk_id1 = self.sometimes(
            [7], self.choice([0, -1, 64, 9000, LONG_MIN, LONG_MAX]), 0.7
        )
        strings = [self.choice(EDGE_CASE_STRINGS) for _ in range(5)]
        strings.append(
            self.sometimes(
                ["y" * 300_000, "é" * 260_000, "z" * 1_100_000], "short", 0.05
            )
        )
        arrays = [
            self.choices(ZOO_IDS, k=self.choice([0, 1, 10, 70]))
            + self.sometimes([[None]], [], 0.01)
            for _ in "ab"
        ]
        fields = [
            self.randrange(50),
            fk_id1,
            self.randrange(3),
            self.choice(ZOO_IDS),
            *strings,
            *arrays,
        ]
        return self.or_null(self.choice(EDGE_CASE_STRINGS)), *(
            self.sometimes([None], field, 0.005) for field in fields
        )


def write_edge_case_tables(data_dir, seed, n_rows=400, n_files=1):
    """Write each input table as ``n_files`` Parquet files. With ``n_rows=0``, only the schema registry has rows."""
    generator = EdgeCaseRowGenerator(seed)
    stored_zoo_ids = [BUSY_ZOO, 999, 1000, *ZOO_IDS[::2]] if n_rows else []
    tables = {
        "food_parcels": generator.log(generator.parcel, n_rows),
        "animal_log": generator.log(generator.animal_row, n_rows),
        "opening_fills": generator.log(generator.opening_fill, n_rows // 2),
        "past_outcomes": generator.log(generator.past_outcome, n_rows),
        "topic_dump": generator.log(generator.dumped_record, 2 * n_rows),
        "wide_records": generator.log(generator.wide_record, n_rows),
        "stored_rosters": [
            generator.stored_roster(zoo_id) for zoo_id in stored_zoo_ids
        ],
        "schema_registry": build_registry_rows(),
        "published_dump": generator.log(generator.published_record, n_rows),
    }
    for name in SCHEMAS:
        for part in range(n_files):
            write_table(
                f"{data_dir}/{name}.parquet/{part}.parquet",
                name,
                tables[name][part::n_files],
            )
    return str(data_dir)
