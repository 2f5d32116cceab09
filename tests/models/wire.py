"""Pure-Python reference implementation of Avro message framing and partition hashing."""

import io
import json


def varint(number):
    remaining = 2 * number if number >= 0 else -2 * number - 1
    result = bytearray()
    while remaining >= 128:
        remaining, low_bits = divmod(remaining, 128)
        result.append(128 + low_bits)
    return bytes([*result, remaining])


def avro(value):
    """Encode a value as Avro binary, treating tuples as records and lists as arrays."""
    if isinstance(value, int):
        return varint(value)
    if isinstance(value, str):
        return varint(len(value.encode())) + value.encode()
    items = b"".join(map(avro, value))
    if isinstance(value, tuple):
        return items
    return varint(len(value)) + items + b"\0" if value else b"\0"


def encode_frame(schema_id, *fields):
    return b"\0" + schema_id.to_bytes(4, "big", signed=True) + avro(fields)


def decode_varints(body):
    """Decode a sequence of zigzag varints, or return None if any is malformed or exceeds 64 bits."""
    numbers, digits = [], []
    for byte in body:
        digits.append(byte % 128)
        if len(digits) > 10:
            return None
        if byte < 128:
            numbers.append(
                sum(digit * 128**position for position, digit in enumerate(digits))
            )
            digits = []
    if digits or any(number >= 2**64 for number in numbers):
        return None
    return [-(number + 1) // 2 if number % 2 else number // 2 for number in numbers]


def decode_avro_value(avro_type, stream):
    """Decode the next value of the given Avro type; raise ``ValueError`` if the bytes are malformed."""
    if avro_type in ("int", "long"):
        encoded = stream.read(1)
        while (
            encoded
            and encoded[-1] >= 128
            and len(encoded) <= 10
            and (next_byte := stream.read(1))
        ):
            encoded += next_byte
        (number,) = decode_varints(encoded) or ()
        return number
    if avro_type == "string":
        size = decode_avro_value("long", stream)
        if not 0 <= size <= len(stream.getbuffer()) - stream.tell():
            raise ValueError("impossible length")
        return stream.read(size).decode()
    if avro_type["type"] == "record":
        return tuple(
            decode_avro_value(field["type"], stream) for field in avro_type["fields"]
        )
    items = []
    while count := decode_avro_value("long", stream):
        if count < 0:
            decode_avro_value("long", stream)
        items.extend(
            decode_avro_value(avro_type["items"], stream) for _ in range(abs(count))
        )
    return items


def to_hex(data):
    return None if data is None else data.hex().upper()


def zoo_hash(zoo_id):
    data = zoo_id.to_bytes(
        max(zoo_id, ~zoo_id).bit_length() // 8 + 1, "big", signed=True
    )
    state = 0x9747B28C ^ len(data)

    def mix(word):
        return word * 0x5BD1E995 % 2**32

    for chunk in (data[:4], data[4:]):
        word = int.from_bytes(chunk, "little")
        if len(chunk) == 4:
            state = mix(state) ^ mix(mix(word) ^ mix(word) >> 24)
        elif chunk:
            state = mix(state ^ word)
    state = mix(state ^ state >> 13)
    return (state ^ state >> 15) % 2**31


class Codec:
    """Encodes and decodes frames using the schemas in the schema registry table."""

    def __init__(self, tables):
        self.fields = {
            (row.subject, row.schema_id): row.field_names
            for row in tables.rows("schema_registry")
        }
        self.types = {
            (r.subject, r.schema_id): json.loads(r.schema_json)
            for r in tables.rows("schema_registry")
        }

    def write(self, subject, *fields):
        return encode_frame(
            max(schema_id for name, schema_id in self.fields if name == subject),
            *fields,
        )

    def hex(self, subject, *fields):
        return to_hex(self.write(subject, *fields))

    def inspect(self, subject, data):
        """Validate a frame and return ``(error, schema_id)``; ``error`` is None if the frame is valid."""
        if len(data) < 5 or data[0] != 0:
            return "bad_header", None
        schema_id = int.from_bytes(data[1:5], "big", signed=True)
        if all(registered_id != schema_id for _, registered_id in self.fields):
            return "unknown_schema", schema_id
        if (subject, schema_id) not in self.fields:
            return "wrong_subject", schema_id
        numbers = decode_varints(data[5:])
        is_valid = numbers is not None and len(numbers) == len(
            self.fields[subject, schema_id]
        )
        return (None if is_valid else "bad_body"), schema_id

    def read(self, subject, data, required_fields=()):
        """Decode a frame into a dict, or return None if it is null, invalid or missing a required field."""
        error, schema_id = self.inspect(subject, data or b"")
        record = (
            None
            if error
            else dict(zip(self.fields[subject, schema_id], decode_varints(data[5:])))
        )
        return (
            record
            if record is not None and set(required_fields) <= set(record)
            else None
        )

    def message(self, subject, data):
        """Decode a frame like ``read``, with support for string and array fields."""
        schema_key = subject, int.from_bytes((data or b"")[1:5], "big", signed=True)
        if len(data or b"") < 5 or data[0] or schema_key not in self.types:
            return None
        stream = io.BytesIO(data[5:])
        try:
            values = decode_avro_value(self.types[schema_key], stream)
        except ValueError:
            return None
        return None if stream.read(1) else dict(zip(self.fields[schema_key], values))
