"""Token ids and token counts of whole texts for a byte-level BPE vocabulary.

The vocabulary is a ``tokenizers`` file. Its merges also serve as ranks for
``tiktoken``, which gives the same ids several times faster; special tokens in
a text are recognised as the file's own library does.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.text import batches

#: How byte-level BPE vocabularies split a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space between ASCII letters or digits always starts a new token.
SAFE = re.compile(r"(?<=[A-Za-z0-9]) (?=[A-Za-z0-9])")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Ids of texts, cut at safe boundaries into pieces of bounded length."""

    def __init__(self, content: str, piece_chars: int = 1 << 16):
        import tiktoken

        model = json.loads(content)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {
            bytes(letters[c] for c in token): i
            for token, i in model["model"]["vocab"].items()
            if token not in special
        }
        self._encoding = tiktoken.Encoding(
            "byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special
        )
        self._special = set(special)
        self._piece = piece_chars

    def pieces(self, text: str) -> Iterator[str]:
        """Parts of a text whose ids, put together, are those of the text."""
        at = 0
        while len(text) - at > self._piece:
            cut = SAFE.search(text, at + self._piece)
            if not cut:
                break
            yield text[at : cut.start()]
            at = cut.start()
        yield text[at:]

    def ids(self, text: str) -> np.ndarray:
        found = [
            self._encoding.encode_to_numpy(p, allowed_special=self._special)
            for p in self.pieces(text)
        ]
        return found[0] if len(found) == 1 else np.concatenate(found)

    def count(self, text: str) -> int:
        return sum(
            len(self._encoding.encode_to_numpy(p, allowed_special=self._special))
            for p in self.pieces(text)
        )


@lru_cache(maxsize=2)
def encoder(content: str) -> Encoder:
    """One encoder per vocabulary and Python process."""
    return Encoder(content)


def share_vocabulary(df: DataFrame, vocabulary: str) -> Broadcast[str]:
    """Send a vocabulary file, whose size no input changes, to all executors."""
    with open(vocabulary, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def token_counts(
    docs: DataFrame,
    vocabulary: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    batch_bytes: int = 4 << 20,
) -> DataFrame:
    """Count the UTF-8 bytes and tokens of every whole text.

    Returns the id, ``n_bytes`` and ``n_tokens`` for each row, repeated rows
    included; other columns are left out, whatever their names. A null text
    counts as empty: no bytes, no tokens. Texts are encoded in batches of about
    equal bytes, a long one in pieces cut where no token can cross, and only
    the lengths leave the Python worker.
    """
    shared = share_vocabulary(docs, vocabulary)

    def count(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).count
        for whole in data:
            for part in batches(whole, most=batch_bytes):
                texts = pc.fill_null(part.column("text"), "")
                tokens = pa.array([encode(x.as_py()) for x in texts], pa.int64())
                n_bytes = pc.binary_length(texts).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), n_bytes, tokens], ["id", "n_bytes", "n_tokens"]
                )

    picked = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = picked.schema["id"].dataType.simpleString()
    counted = picked.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_column)
