"""Token counts of whole texts under a byte-pair vocabulary, without producing tokens.

Each stretch of text that no piece can cross is merged on its own: its
characters form a linked list, a heap holds the adjacent pairs that are pieces,
and the best pair is merged until none is left. The count is the number of
initial symbols minus the merges. Word-like stretches repeat a lot, so each
task remembers the counts of those it has seen.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
LIMIT = 4096
_REMEMBERED = 400_000
"""Stretches a task remembers before it starts afresh."""
_LONGEST_REMEMBERED = 48


def read_pieces(path: str) -> dict[str, float]:
    """Score of each piece of a SentencePiece BPE model that text can turn into."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    normal, trained = model.normalizer_spec, model.trainer_spec
    if trained.model_type != trained.BPE or not trained.byte_fallback or normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix:
        raise ValueError(f"{path}: only byte-pair models with byte fallback and unchanged text are supported")
    return {p.piece: p.score for p in model.pieces if p.type == p.NORMAL}


class TokenCounter:
    """Counts tokens as the pieces' own library would make them."""

    def __init__(self, pieces: dict[str, float]):
        self.ranks = {p: -score for p, score in pieces.items()}
        self.characters = {p for p in pieces if len(p) == 1}
        self.joined = {p[k:k + 2] for p in pieces for k in range(len(p) - 1)}
        inner = {c for p in pieces for c in p}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that hold a space after other characters are not supported")
        alone = "".join(c for c in "\n\t\r" if c not in inner)
        self.stretches = re.compile(f"[{alone}]|{SPACE}+[^{SPACE}{alone}]*|[^{SPACE}{alone}]+" if alone else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall
        self.known: dict[str, int] = {}

    def merge(self, text: str) -> int:
        """Tokens of one stretch."""
        rank_of, n = self.ranks.get, len(text)
        heap = [(rank, k, k + 2) for k in range(n - 1) if (rank := rank_of(text[k:k + 2])) is not None]
        heapq.heapify(heap)
        after, before, ends = list(range(1, n + 1)), list(range(-1, n)), list(range(1, n + 1))
        merges = 0
        while heap:
            _, a, end = heapq.heappop(heap)
            b = after[a]
            if b >= n or ends[a] == 0 or ends[b] != end:
                continue  # one side has been merged since
            merges += 1
            ends[a], ends[b], after[a] = end, 0, after[b]
            left, right = before[a], after[a]
            before[right] = a
            if right < n and (rank := rank_of(text[a:ends[right]])) is not None:
                heapq.heappush(heap, (rank, a, ends[right]))
            if left >= 0 and (rank := rank_of(text[left:end])) is not None:
                heapq.heappush(heap, (rank, left, end))
        if self.characters.issuperset(text):
            return n - merges
        # A character that is no piece itself becomes its UTF-8 bytes.
        return n - merges + sum(len(c.encode()) - 1 for k, c in enumerate(text) if c not in self.characters and ends[k] == k + 1)

    def parts(self, text: str) -> int:
        """Tokens of one stretch, cut where no piece holds both neighbours."""
        known, total, first = self.known, 0, 0
        for k in range(1, len(text) + 1):
            if text[k - 1:k + 1] not in self.joined:
                part = text[first:k]
                n = known.get(part)
                if n is None:
                    n = self.merge(part)
                    if k - first <= _LONGEST_REMEMBERED:
                        known[part] = n
                total, first = total + n, k
        return total

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        found = self.stretches(SPACE + text.replace(" ", SPACE))
        known = self.known
        try:
            return sum(map(known.__getitem__, found))
        except KeyError:
            total = 0
            for x in found:
                n = known.get(x)
                if n is None:
                    n = self.parts(x)
                    if len(x) <= _LONGEST_REMEMBERED:
                        if len(known) >= _REMEMBERED:
                            known.clear()
                        known[x] = n
                total += n
            return total


def count_tokens(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text", limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit for each row of ``docs``.

    ``model`` is the path of a SentencePiece BPE model, by default
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR. The driver reads it and sends
    the pieces to the tasks. No begin, end or other special token is counted.
    Null and empty texts have 0 bytes and 0 tokens; ids are passed through as
    they are, null and repeated ones included. Other columns are not read.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(pieces.value)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.col(text_col).cast("string")
    counted = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return counted.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
