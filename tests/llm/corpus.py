"""Test documents and helpers. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
from xxhash import xxh64_intdigest

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "It's  a\N{NO-BREAK SPACE} test,isn't it?\n\n ÉÈ é. ß 中文。 😀 \x00 <|endoftext|> a  <|endoftext|>b <word end> x.",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}a ΟΔΟΣ İ \N{EM SPACE} x\x85 y\x1c z 'll 3.14,  \n",
]


def generate_text(
    seed: int, num_words: int, letters: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def with_ids(values: list, first: int = 0) -> list[tuple]:
    return list(enumerate(values, first))


def to_string_array(texts: list[str | None]) -> pa.Array:
    return pa.array(texts, pa.string())


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
