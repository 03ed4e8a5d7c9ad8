"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import os
import random
import re
import string
import zlib
from collections import Counter
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "row_id",
    "spans",
    "score",
    "kept",
    "words",
    "start",
    "length",
    "lane",
    "hash",
    "changed",
]
DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
    + [("n_chars", pa.int64()), *((name, pa.string()) for name in CONFLICTING_COLUMNS)]
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "x",
    "Ünï ÇÖDÉ İK ΣΑΣ 漢字 😀\u00a0\u2003 e\u0301",
]
EDGE_CASE_TEXTS += ["a\x00b\x1fc\x7f", "one  two\r\n\r\nthree "]

_SYLLABLES = {
    "aa": "th er on an ing ed sh ly wh ou".split(),
    "bb": "sch ung ein ü ß ge pf keit ö ach".split(),
    "cc": "ко ли на ст ра ви ще до ны я".split(),
}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def with_edge_case_rows(texts):
    """Return (id, text) pairs for ``texts`` and the edge-case texts, plus a duplicate row, duplicate id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    duplicate_row = (-1, generate_text("repeated", 60))
    duplicate_id_rows = [(-2, generate_text(seed, 50)) for seed in ("first", "second")]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, generate_text("nameless", 50)),
        (None, None),
    ]


def documents(rows):
    """Build an Arrow table of documents from (id, text) or (id, text, language) tuples."""
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, row), n_chars=row[1] and len(row[1]) or None)
        for row in rows
    ]
    return pa.Table.from_pylist(
        [record | {name: name for name in CONFLICTING_COLUMNS} for record in records],
        DOCUMENTS_SCHEMA,
    )


def write_corpus(folder, **tables):
    """Write each table as three Parquet files so that multiple tasks read it."""
    for name, table in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            rows = table.take(np.arange(part, len(table), 3))
            pq.write_table(rows, folder / f"{name}.parquet" / f"part-{part}.parquet")
    return str(folder)


def records(df):
    return df.toArrow().to_pylist()


def collect_multiset(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(tuple(row.values()) for row in records(df.select(*columns or "*")))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def split_phrase_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_components(rows):
    """Map each document id to its connected component using all-pairs Jaccard similarity."""
    shingle_sets = {
        (doc_id, frozenset(shingles(text)))
        for doc_id, text in rows
        if doc_id is not None
    }
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingle_sets, 2):
        if (
            shingles_a
            and labels[id_a] != labels[id_b]
            and 100 * len(shingles_a & shingles_b) >= 75 * len(shingles_a | shingles_b)
        ):
            min_label, max_label = sorted((labels[id_a], labels[id_b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return labels


def reference_repeat_masks(texts, min_bytes=200):
    """Return a mask per text of the bytes covered by a repeated window, found by counting all windows."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows_by_text = [
        [
            encoded[offset : offset + min_bytes]
            for offset in range(len(encoded) - min_bytes + 1)
        ]
        for encoded in encoded_texts
    ]
    counts = Counter(window for windows in windows_by_text for window in windows)
    masks = [np.zeros(len(encoded), bool) for encoded in encoded_texts]
    for mask, windows in zip(masks, windows_by_text):
        for offset in (
            offset for offset, window in enumerate(windows) if counts[window] > 1
        ):
            mask[offset : offset + min_bytes] = True
    return masks


@cache
def tokenizer_definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@cache
def _tokenizer(name):
    return Tokenizer.from_str(tokenizer_definition(name))


def token_ids(name, text):
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())
