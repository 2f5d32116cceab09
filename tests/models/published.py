"""Reference implementations of the queries that read records from external producers."""

from collections import Counter, defaultdict
from hashlib import sha256

from tests.models.frames import ingest_outcome_frames
from tests.models.wire import Codec, avro


def messages(tables, topic):
    """Yield (row, decoded key, decoded value) for the topic's rows whose key and value are each valid or null."""
    codec = Codec(tables)
    for row in (row for row in tables.log("published_dump") if row.topic == topic):
        key = codec.message(f"{topic}-key", row.key_bytes)
        value = codec.message(f"{topic}-value", row.value_bytes)
        if (key or row.key_bytes is None) and (value or row.value_bytes is None):
            yield row, key, value


def ingest_roster_frames(tables):
    latest_by_zoo = {
        key["zoo_id"]: (row, value)
        for row, key, value in messages(tables, "rosters")
        if key
    }
    for zoo, (row, value) in latest_by_zoo.items():
        if value:
            animals = sorted(set(value["animals"]))
            yield zoo, row.seq, row.record_ts, len(animals), ",".join(
                "%d:%d:%d" % animal for animal in animals
            )


def roster_frame_diffs_stream(tables):
    rosters = defaultdict(set)
    for row, key, value in messages(tables, "rosters"):
        if key:
            zoo, new = key["zoo_id"], set(value["animals"] if value else ())
            yield from (
                (row.seq, zoo, *animal, 1 if animal in new else -1)
                for animal in rosters[zoo] ^ new
            )
            rosters[zoo] = new


def ingest_wide_frames(tables):
    for topic in ("wide", "lists"):
        for row, key, value in messages(tables, topic):
            records = value.get("records", [tuple(value.values())]) if value else []
            for position, (*fields, frs, fts) in enumerate(records, 1):
                array_strings = (",".join(map(str, array)) for array in (frs, fts))
                yield row.seq, position, topic, key and str(
                    *key.values()
                ), *fields, *array_strings


def status_outcome_reconcile(tables):
    fills = defaultdict(lambda: ([], []))
    for _, _, zoo, _, animal, fill, _, discarded in ingest_outcome_frames(tables):
        if not discarded:
            fills[zoo, animal][0].append(fill)
    for _, key, value in messages(tables, "status"):
        if key and value:
            fills[key["zoo_id"], key["animal_id"]][1].append(value["fill"])
    for join_key, sides in fills.items():
        n_matched = (Counter(sides[0]) & Counter(sides[1])).total()
        yield *join_key, n_matched, *(len(s) - n_matched for s in sides), *(
            s[-1] if s else None for s in sides
        )


def _fits_int32(kind, value):
    if isinstance(kind, str):
        return kind == "string" or -(2**31) <= value < 2**31
    if kind["type"] == "array":
        return all(_fits_int32(kind["items"], item) for item in value)
    return all(
        f["name"] in ("frs", "fts") or _fits_int32(f["type"], v)
        for f, v in zip(kind["fields"], value)
    )


def narrow_frames_to_int32(tables):
    codec = Codec(tables)

    def narrow_frame(subject, data):
        if data is None:
            return "ok", None
        if (fields := codec.message(subject, data)) is None:
            return "unsound", None
        latest_version = max(
            version for version in codec.fields if version[0] == subject
        )
        if subject == "outcomes-value":
            fields = dict(zip(codec.fields[latest_version], fields.values()))
        record = tuple(map(fields.get, codec.fields[latest_version]))
        if None in record:
            return "unsound", None
        if not _fits_int32(codec.types[latest_version], record):
            return "out_of_range", None
        return "ok", sha256(avro(record)).hexdigest()

    for source in ("topic_dump", "published_dump"):
        for row in tables.log(source):
            sides = narrow_frame(f"{row.topic}-key", row.key_bytes), narrow_frame(
                f"{row.topic}-value", row.value_bytes
            )
            status = max(
                (status for status, _ in sides),
                key=["ok", "out_of_range", "unsound"].index,
            )
            yield source, row.seq, row.topic, status, *(
                digest if status == "ok" else None for _, digest in sides
            )
