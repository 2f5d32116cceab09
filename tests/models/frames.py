"""Reference implementations of the queries that decode, encode or measure framed records."""

from collections import Counter, defaultdict
from hashlib import sha256
from types import SimpleNamespace

from tests.models.feeding import (
    ZooState,
    group_by,
    merge_logs_by_seq,
    get_opening_fill_rows,
    parcels,
    get_valid_upserts,
)
from tests.models.wire import Codec, to_hex, avro, encode_frame, varint, zoo_hash

MAX_MESSAGE_BYTES = 1_048_576


def topic(tables, name):
    return [row for row in tables.log("topic_dump") if row.topic == name]


def changelog(tables):
    deletes = [
        row
        for row in tables.log("animal_log")
        if row.deleted and row.animal_id is not None
    ]
    return merge_logs_by_seq(get_valid_upserts(tables), deletes)


def replay_roster_changes(log):
    """Replay (seq, animal, record or None) rows, yielding (seq, sign, zoo, sorted animals) after each roster change."""
    current_records, rosters = {}, defaultdict(set)
    for seq, animal, new in log:
        old, current_records[animal] = current_records.get(animal), new
        for sign, record in ((-1, old), (1, new)):
            if record and old != new:
                rosters[record[0]] ^= {(animal, *record)}
                yield seq, sign, record[0], sorted(rosters[record[0]])


def frame_validation(tables):
    codec = Codec(tables)
    for row in (
        row
        for name in ("animals", "food", "fills", "outcomes")
        for row in topic(tables, name)
    ):
        for side, data in (("key", row.key_bytes), ("value", row.value_bytes)):
            if (
                data is not None
                and (result := codec.inspect(f"{row.topic}-{side}", data))[0]
            ):
                yield row.seq, side, row.topic, *result, len(data)


def schema_usage(tables):
    codec = Codec(tables)
    rows_by_schema = defaultdict(list)
    for row in tables.log("topic_dump"):
        for subject, data in (
            (f"{row.topic}-key", row.key_bytes),
            (f"{row.topic}-value", row.value_bytes),
        ):
            rows_by_schema[subject, codec.inspect(subject, data or b"")[1]].append(row)
    for (subject, schema_id), rows in rows_by_schema.items():
        if schema_id is not None:
            registered_ids = [
                registered_id for name, registered_id in codec.fields if name == subject
            ]
            is_latest = (
                schema_id == max(registered_ids)
                if schema_id in registered_ids
                else None
            )
            latest_ts = max(
                (row.record_ts for row in rows if row.record_ts), default=None
            )
            yield subject, schema_id, len(rows), rows[-1].seq, latest_ts, is_latest


def ingest_animal_frames(tables):
    codec = Codec(tables)
    for row in topic(tables, "animals"):
        key = codec.read("animals-key", row.key_bytes)
        deleted = row.value_bytes is None
        value = {} if deleted else codec.read("animals-value", row.value_bytes)
        if key is not None and value is not None:
            fields = value.get("zoo_id"), value.get("max_calories")
            yield row.seq, row.record_ts, key.get("animal_id"), deleted, *fields


def ingest_food_frames_stream(tables):
    codec = Codec(tables)
    for row in topic(tables, "food"):
        if (value := codec.read("food-value", row.value_bytes)) is not None:
            _, schema_id = codec.inspect("food-value", row.value_bytes)
            yield row.seq, row.record_ts, schema_id, *map(
                value.get, ("food_id", "zoo_id", "calories")
            )


def ingest_outcome_frames(tables):
    codec = Codec(tables)
    for row in topic(tables, "outcomes"):
        if len(value := codec.read("outcomes-value", row.value_bytes) or {}) == 5:
            yield row.seq, *value.values(), list(value)[1] == "calories", list(
                value.values()
            )[3] == -1


def fill_state_restore(tables):
    codec, state = Codec(tables), {}
    for row in topic(tables, "fills"):
        key = codec.read("fills-key", row.key_bytes, ["zoo_id", "animal_id"])
        value = codec.read("fills-value", row.value_bytes, ["fill"])
        if key and (value or row.value_bytes is None):
            state[key["zoo_id"], key["animal_id"]] = value and (
                value["fill"],
                row.seq,
                row.record_ts,
            )
    return [(*state_key, *entry) for state_key, entry in state.items() if entry]


def rekey_animal_frames(tables):
    codec = Codec(tables)
    for row in topic(tables, "animals"):
        if value := codec.read(
            "animals-value", row.value_bytes, ["zoo_id", "animal_id"]
        ):
            key = codec.hex("residents-key", value["zoo_id"], value["animal_id"])
            yield row.seq, key, to_hex(row.value_bytes), zoo_hash(value["zoo_id"]) % 8


def values(tables, name, *fields):
    codec = Codec(tables)
    decoded = (
        (row, codec.read(f"{name}-value", row.value_bytes, fields))
        for row in topic(tables, name)
    )
    return [
        SimpleNamespace(seq=row.seq, record_ts=row.record_ts, **value)
        for row, value in decoded
        if value
    ]


def feed_from_frames(tables, is_eligible, rank=None):
    animals = [
        r
        for r in values(tables, "animals", "animal_id", "zoo_id", "max_calories")
        if is_eligible(r.animal_id)
    ]
    state = ZooState(
        {entry[:2]: entry[2] for entry in fill_state_restore(tables)}, rank=rank
    )
    return state.feed(
        merge_logs_by_seq(
            animals, values(tables, "food", "food_id", "zoo_id", "calories")
        )
    )


def feeder_state_changelog_stream(tables):
    codec = Codec(tables)
    outcomes = feed_from_frames(
        tables, lambda animal: varint(animal) <= varint(2**31 - 1), rank=varint
    )
    updates = [
        (o.zoo_id, o.animal_id, o.fill, o.seq, o.record_ts)
        for o in outcomes
        if o.status == "accepted"
    ]
    for origin, entries in (("loaded", fill_state_restore(tables)), ("fed", updates)):
        for zoo, animal, fill, seq, record_ts in entries:
            frames = codec.hex("fills-key", zoo, animal), codec.hex("fills-value", fill)
            yield seq, origin, record_ts, *frames, zoo_hash(zoo) % 8


def schema_upgrade_stream(tables):
    codec = Codec(tables)
    rows = [
        row
        for row in tables.log("topic_dump")
        if row.topic in ("animals", "food") and row.value_bytes is not None
    ]
    for row in rows:
        subject = f"{row.topic}-value"
        error, schema_id = codec.inspect(subject, row.value_bytes)
        oldest = min(
            registered_id for name, registered_id in codec.fields if name == subject
        )
        valid_state = (
            "released"
            if row.seq <= (rows[0].seq + rows[-1].seq) // 2 and schema_id != oldest
            else "decoded"
        )
        state = {
            None: valid_state,
            "unknown_schema": "waiting",
            "wrong_subject": "waiting",
        }.get(error, "unsound")
        fields = codec.read(subject, row.value_bytes) or {}
        field_names = "animal_id", "food_id", "zoo_id", "max_calories", "calories"
        yield row.seq, row.topic, schema_id, state, *map(fields.get, field_names)


def retracting_rule_cap_tally(tables):
    log = [
        (r.seq, r.animal_id, None if r.deleted else (r.zoo_id, r.max_calories))
        for r in changelog(tables)
    ]
    for *change, animals in replay_roster_changes(log):
        counts = Counter(cap for *_, cap in animals)
        yield *change, len(counts), *min(
            counts.items(), key=lambda item: (-item[1], item[0]), default=(None, 0)
        )


def feeder_job_stream(tables):
    codec = Codec(tables)
    for o in feed_from_frames(tables, lambda animal: animal >= 0):
        outcome = codec.hex(
            "outcomes-value", o.food_id, o.zoo_id, o.calories, o.animal_id, o.fill
        )
        yield "outcomes", o.seq, codec.hex("outcomes-key", o.food_id), outcome
        if o.status == "accepted":
            yield "status", o.seq, codec.hex(
                "status-key", o.zoo_id, o.animal_id
            ), codec.hex("status-value", o.fill)


def roster_job_stream(tables):
    codec = Codec(tables)
    log = [
        (seq, animal, None if deleted else tuple(record))
        for seq, _, animal, deleted, *record in ingest_animal_frames(tables)
        if animal is not None and (deleted or None not in record)
    ]
    for seq, sign, zoo, animals in replay_roster_changes(log):
        yield seq, sign, codec.hex("rosters-key", zoo), codec.hex(
            "rosters-value", animals
        )


def roster_traffic_sizes(tables):
    log = [
        (r.seq, r.animal_id, None if r.deleted else (r.zoo_id, r.max_calories))
        for r in changelog(tables)
    ]
    for zoo, changes in group_by(
        replay_roster_changes(log), lambda change: change[2]
    ).items():
        sizes = [
            len(encode_frame(0, zoo) + encode_frame(0, change[3])) for change in changes
        ]
        yield zoo, len(sizes), sum(sizes), max(sizes), sizes[-1]


def export_animal_frames(tables):
    codec = Codec(tables)
    for row in changelog(tables):
        value = (
            None
            if row.deleted
            else codec.hex("animals-value", row.animal_id, row.zoo_id, row.max_calories)
        )
        yield row.seq, row.record_ts, codec.hex("animals-key", row.animal_id), value


def export_parcel_frames_stream(tables):
    codec = Codec(tables)
    for row in parcels(tables):
        if row.food_id is not None:
            value = codec.hex("food-value", row.food_id, row.zoo_id, row.calories)
            yield row.seq, codec.hex("food-key", row.food_id), value


def fill_state_export(tables):
    codec = Codec(tables)
    for key, row in get_opening_fill_rows(tables).items():
        frames = codec.hex("fills-key", *key), codec.hex("fills-value", row.fill)
        yield *key, *frames, zoo_hash(row.zoo_id) % 8, row.record_ts


def roster_publish(tables):
    codec = Codec(tables)
    for row in tables.rows("stored_rosters"):
        animals = sorted(
            {tuple(a.values()) for a in row.animals if a and None not in a.values()}
        )
        key = codec.write("rosters-key", row.zoo_id)
        value = codec.write("rosters-value", animals)
        size = len(key + value)
        yield row.zoo_id, len(animals), to_hex(key), sha256(
            value
        ).hexdigest(), size, size <= MAX_MESSAGE_BYTES


def wide_records(tables):
    """Yield records whose value has no nulls, adding the ``value`` tuple and serialized message ``size``."""
    for row in tables.log("wide_records"):
        value = tuple(vars(row).values())[2:]
        if None not in value and None not in row.frs + row.fts:
            key = b"" if row.record_key is None else encode_frame(0, row.record_key)
            yield SimpleNamespace(
                **vars(row), value=value, size=len(key + encode_frame(0, value))
            )


def wide_record_round_trip(tables):
    codec = Codec(tables)
    for row in wide_records(tables):
        key = None if row.record_key is None else codec.hex("wide-key", row.record_key)
        value = codec.write("wide-value", row.value)
        yield row.seq, key, len(value), sha256(
            value
        ).hexdigest(), row.record_key, row.str1, ",".join(map(str, row.frs))


def wide_size_profile(tables):
    for fk_id, rows in group_by(wide_records(tables), lambda row: row.fk_id1).items():
        sizes = [row.size for row in rows]
        yield fk_id, len(sizes), min(sizes), max(sizes), sum(
            sizes
        ), MAX_MESSAGE_BYTES * len(sizes) // sum(sizes)


def list_oversize_guard(tables):
    for fk_id, rows in group_by(wide_records(tables), lambda row: row.fk_id1).items():
        size = len(
            encode_frame(0, fk_id) + encode_frame(0, [row.value for row in rows])
        )
        yield fk_id, len(rows), size, size <= MAX_MESSAGE_BYTES


def list_split_to_fit(tables, limit=MAX_MESSAGE_BYTES):
    def get_size(fk_id, n_records, n_bytes):
        return (
            len(encode_frame(0, fk_id) + encode_frame(0, []) + varint(n_records))
            + n_bytes
        )

    for fk_id, rows in group_by(wide_records(tables), lambda row: row.fk_id1).items():
        messages = []
        for row in rows:
            n_bytes = len(avro(row.value))
            if get_size(fk_id, 1, n_bytes) > limit:
                continue
            if (
                not messages
                or get_size(
                    fk_id, len(messages[-1].seqs) + 1, messages[-1].n_bytes + n_bytes
                )
                > limit
            ):
                messages.append(SimpleNamespace(seqs=[], n_bytes=0))
            messages[-1].seqs.append(row.seq)
            messages[-1].n_bytes += n_bytes
        for message_number, m in enumerate(messages, 1):
            yield fk_id, message_number, m.seqs[0], m.seqs[-1], len(m.seqs), get_size(
                fk_id, len(m.seqs), m.n_bytes
            )
