"""Test data builders and pure-Python reference implementations. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
import struct
import zlib
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n ",
    "one",
    "  Two   spaces,\ttabs\x0b and\n\nlines  \n ",
    "ÉCOLE école İstanbul ﬁn ① \x00 \x1c",
    "hard\u00a0 space\u2003 wide\u3000 next\u0085 line   end\u2028 ",
    "▁marker ▁ ▁▁inside▁",
    "数据 🙂🙂 данные it's they'll 12,345",
    "<s>tags</s> <unk> <|endoftext|> a<|endoftext|>  b",
    "x" * 3000,
]

# Names that operators use for their own intermediate and result columns.
CONFLICTING_COLUMNS = "ids block score shard slot row_no component_id text_key size label kept part".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(pick: random.Random, n_words: int) -> str:
    """Generate pronounceable pseudo-words, where short words recur often and long ones rarely."""
    syllables = "ba de ki lo mu na pe ri so tu va ze".split()
    return " ".join(
        "".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(n_words)
    )


def mutate_text(pick: random.Random, text: str, n_changes: int) -> str:
    words = text.split()
    for index in pick.sample(range(len(words)), n_changes):
        words[index] = f"new{pick.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, an id with two texts and null ids."""
    rng = random.Random(0)
    duplicate_row = (50, prose(rng, 30))
    extra_rows = [
        (40, prose(rng, 60_000)),
        duplicate_row,
        duplicate_row,
        (51, "first"),
        (51, "second"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_rows,
        (None, "nameless"),
        (None, None),
        (-(2**63), "lowest"),
    ]


def make_documents_df(spark, records) -> DataFrame:
    """Build a multi-partition DataFrame of (id, text) records plus ``CONFLICTING_COLUMNS``."""
    docs_df = create_local_df(
        spark, list(records), "doc_id long, text string"
    ).repartition(3)
    return docs_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_ASCII_LOWER))


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = tokenize(text)
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size and intersection_size / (
        len(left) + len(right) - intersection_size
    )


def find_similar_pairs(texts: dict[int, str]) -> list[tuple[int, int]]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    return [
        (a, b)
        for a, b in combinations(shingles, 2)
        if jaccard(shingles[a], shingles[b]) >= 0.75
    ]


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def token_checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def sorted_reprs(records) -> list[str]:
    return sorted(map(repr, records))
