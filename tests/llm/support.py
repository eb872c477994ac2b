"""Synthetic test texts and plain Python reference implementations of the operators."""

import hashlib
import os
import random
import re
import string
import struct
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import strategies as st
from tokenizers import Tokenizer

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "a\u00a0b \u2003 c\u0085 \x1c d\u3000 \u00a0\u00a0 e",
    "caf\u00e9 cafe\u0301 \u0301x \u039f\u0394\u039f\u03a3 \u0130 \u00df \u4e2d\u6587 \U0001f600",
    "it's  we'll 'd.,\n\n\n x \n 1,234.50 ...!!! \x00",
    "a <|endoftext|>  b\n\n <|startoftext|>c<|ENDOFTEXT|> </w>",
    "a" * 3001,
]

_TEXT_FRAGMENTS = [
    *"  \n\n\t.,'aaZ1!\u00a0\u0301\u03a3\u2028",
    "the",
    "'s",
    "tion",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(_TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random text in which repeated word bigrams are unlikely."""
    rng = random.Random(seed)
    lengths = (rng.randint(2, 8) for _ in range(n_words))
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=n)) for n in lengths)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(1, len(words) - shingle_size + 1)) if words else []
    return {tuple(words[start : start + shingle_size]) for start in starts}


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def cluster_similar_texts(texts: dict, shingle_size: int) -> dict:
    shingles_by_id = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    pairs = combinations(shingles_by_id.items(), 2)
    return find_connected_components(
        shingles_by_id,
        (
            (i, j)
            for (i, a), (j, b) in pairs
            if a and 100 * len(a & b) >= 80 * len(a | b)
        ),
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_document_texts(data_dir: str) -> dict:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()
