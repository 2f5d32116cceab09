"""Small synthetic test corpora and pure-Python reference implementations for the operators."""

import random
import re

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score size label node root copies kept digest offset length sequence_id count trained metadata removed _salt block"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lowercase(text):
    return (text or "").encode().lower().decode()


def generate_random_text(rng, n_words, vocab_size=3000):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_documents():
    """Return rows with unique ids covering nulls, blanks, mixed whitespace, duplicates, shared passages and a very long text."""
    rng = random.Random(1)
    passage = generate_random_text(rng, 70)
    original = generate_random_text(rng, 200)
    texts = [
        None,
        "",
        " ",
        "\t\n",
        None,
        "one",
        "One",
        " one",
        "one ",
        "one  two",
        "one\x0b\x0c\rtwo",
        "one two",
    ]
    texts += [
        "Ärger İstanbul. e\u0301 \u0301x ΟΔΟΣ 中文 😀 it's 12,5 <|endoftext|> A<|EndOfText|>"
    ]
    texts += ["a\x00b \x1c c\xa0d"]
    texts += [
        original,
        original,
        original.upper(),
        original.replace(" ", "\n "),
        apply_random_edits(rng, original, 2),
    ]
    texts += [
        "la " * 300,
        f"{passage} {passage}",
        generate_random_text(rng, 60_000),
        " ".join(passage.split()[:19]),
    ]
    texts += [
        f"{generate_random_text(rng, 10 * n)} {passage} {generate_random_text(rng, 40)}"
        for n in range(6)
    ]
    texts += [generate_random_text(rng, rng.randrange(1, 400)) for _ in range(60)]
    ids = rng.sample(range(-50, 1000), len(texts) - 2) + [2**63 - 1, -(2**63)]
    return [
        (doc_id, text, rng.choice(["a", "a", "B", "é", "", None]))
        for doc_id, text in zip(ids, texts)
    ]


def find_component_roots(node_ids, edges):
    neighbours = {node: [] for node in node_ids}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    roots = {}
    for start in sorted(node_ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots


def collect_by_id(df, *columns):
    """Collect a dict keyed by the first column, which must be unique. Values are scalars for one column, else tuples."""
    rows = df.collect()
    values_by_id = {
        row[0]: (
            tuple(row[name] for name in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
