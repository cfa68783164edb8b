"""Packing tokenised documents into training sequences of bounded length.

Documents follow one another in order, and a sequence is a window over that
stream. Where to cut is chosen by dynamic programming: a window that is not
full wastes padding, and a cut inside a document costs a penalty, smaller at
the end of a sentence than within one. The least total over all ways to cut
is found in linear time, since the best previous cut of every candidate is
the front of a monotone queue.

Every partition packs its own rows, so nothing is shuffled, and what is left
at a partition's end becomes sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from airprox.llm.texts import kept_for_stage, quoted, ship_package

#: Tokens that one run of the cutting algorithm looks at, and bytes of words and
#: ids that are remembered; both bound a task's memory.
BLOCK_TOKENS = 1_000_000
REMEMBERED_BYTES = 128 << 20
#: What a remembered word takes besides its characters and ids.
_ENTRY_BYTES = 180
#: Cost in tokens of a cut at the end of a sentence, and within one.
SENTENCE_PENALTY, WORD_PENALTY = 2, 16
#: Tokens between places for a cut where sentences are longer.
STRIDE = 32

#: A run of letters that ends before white space, a full stop or a comma, or
#: else everything up to white space.
_PART = re.compile(r"[A-Za-z]++(?![^\x20\x09-\x0D.,])|[^\x20\x09-\x0D]+")
_PLAIN = re.compile(r"[a-z]+")


class Encoder:
    """Token ids of texts, each part of a text encoded once and remembered.

    This holds for tokenizers that treat the parts apart from each other and
    perhaps ignore case, which is tried out first. Others get whole texts. With
    ``markers``, strings like ``<|endoftext|>`` in a text become the tokens that
    they name, as the tokenizer has it; otherwise they are ordinary text.
    """

    def __init__(self, tokenizer_json: str, markers: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = not markers
        # Words met lately, and those met before that; only the former grow.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0
        added = self.tokenizer.get_added_tokens_decoder()
        self.markers = {t.content: i.to_bytes(4, "little") for i, t in added.items() if markers or not t.special}
        exact = not any(t.normalized or t.lstrip or t.rstrip or t.single_word for t in added.values())
        probe = "An ab,cd. It's\n\nÉté... x1, (b) end."
        whole, lower, *parts = self._encode([probe, probe.lower(), *_PART.findall(probe)])
        self.by_part, self.ignores_case = exact and whole == b"".join(parts), whole == lower
        # Markers are found before texts are put in lower case, which must not
        # bring new ones into being.
        self.tokenizer.encode_special_tokens |= self.by_part
        # Plain words may skip the steps that would leave them as they are.
        steps = self.tokenizer.pre_tokenizer
        self.plain = self.by_part and steps is not None and [w for w, _ in steps.pre_tokenize_str("abcd")] == ["abcd"]

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _learn(self, parts: list[str]) -> None:
        if self.size > REMEMBERED_BYTES // 2:
            self.older, self.known, self.size = self.known, {}, 0
        new = {p for p in parts if p not in self.known}
        found = {p: self.older[p] for p in new if p in self.older}
        new.difference_update(found)
        plain = {p for p in new if self.plain and _PLAIN.fullmatch(p)}
        model = self.tokenizer.model
        for p in plain:
            found[p] = b"".join([t.id.to_bytes(4, "little") for t in model.tokenize(p)])
        rest = list(new - plain)
        found.update(zip(rest, self._encode(rest)))
        self.known.update(found)
        self.size += sum(map(len, found)) + sum(map(len, found.values())) + _ENTRY_BYTES * len(found)

    def __call__(self, text: str) -> np.ndarray:
        if not self.by_part:
            return np.frombuffer(self._encode([text])[0], dtype="<u4")
        found, at = [], 0
        if any(m in text for m in self.markers):
            for m in re.finditer("|".join(map(re.escape, sorted(self.markers, key=len, reverse=True))), text):
                found += [self._plain_text(text[at : m.start()]), self.markers[m[0]]]
                at = m.end()
        found.append(self._plain_text(text[at:]))
        return np.frombuffer(b"".join(found), dtype="<u4")

    def _plain_text(self, text: str) -> bytes:
        if self.ignores_case and _western(text):
            text = text.lower()
        parts = _PART.findall(text)
        try:
            return b"".join(map(self.known.__getitem__, parts))
        except KeyError:
            self._learn(parts)
            return b"".join(map(self.known.__getitem__, parts))

    def sentence_ends(self) -> np.ndarray:
        """For each token id, whether a sentence can end with it."""
        ids = self.tokenizer.get_vocab()
        table = np.zeros(max(ids.values(), default=0) + 1, dtype=bool)
        for token, i in ids.items():
            plain = token.removesuffix("</w>")
            table[i] = plain.rstrip("\"')]*")[-1:] in (".", "!", "?") and not any(map(str.isalnum, plain))
        return table


def _western(text: str) -> bool:
    """Whether all characters are below U+0100, where lower case is simple."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def best_cuts(places: list[int], penalties: list[int], window: int) -> list[int]:
    """Indices of the cuts with the least padding and penalties.

    ``places`` are increasing positions, the first one the start, no two
    neighbours more than ``window`` apart. The last cut is where the waste is
    least among the places within a window of the end; a later run goes on
    from there.
    """
    waste, previous, key = [0] * len(places), [0] * len(places), [0] * len(places)
    key[0] = places[0]
    queue = deque([0])
    for j in range(1, len(places)):
        at = places[j]
        while places[queue[0]] < at - window:
            queue.popleft()
        best = queue[0]
        previous[j] = best
        waste[j] = key[best] + window - at + penalties[j]
        key[j] = waste[j] + at
        while queue and key[queue[-1]] >= key[j]:
            queue.pop()
        queue.append(j)
    last = [j for j in range(len(places) - 1, 0, -1) if places[j] > places[-1] - window]
    cuts, j = [], min(last, key=waste.__getitem__, default=0)
    while j:
        cuts.append(j)
        j = previous[j]
    return cuts[::-1]


def candidates(ids: np.ndarray, ends: np.ndarray, sentence: np.ndarray, stride: int) -> tuple[list[int], list[int]]:
    """Places for a cut and their penalties: document ends, sentence ends,
    and every ``stride`` tokens where those are further apart."""
    known = np.minimum(ids, len(sentence) - 1)
    penalty = np.full(len(ids) + 1, -1, dtype=np.int64)
    penalty[1:][sentence[known]] = SENTENCE_PENALTY
    penalty[ends] = 0
    penalty[0] = 0
    places = np.flatnonzero(penalty >= 0)
    gaps = np.append(places[1:], len(ids)) - places
    for a, gap in zip(places[gaps > stride], gaps[gaps > stride]):
        penalty[a + stride : a + gap : stride] = WORD_PENALTY
    places = np.flatnonzero(penalty >= 0)
    return places.tolist(), penalty[places].tolist()


class Packer:
    """Packs a stream of documents; looks at two blocks of tokens at most."""

    def __init__(self, window: int, sentence: np.ndarray, first_id: int):
        self.window, self.sentence, self.sequence = window, sentence, first_id
        self.stride = min(STRIDE, window)
        self.open: list[tuple] = []  # key, ids, start in the document, its size
        self.size = 0

    def add(self, key: object, ids: np.ndarray) -> Iterator[tuple]:
        block = max(BLOCK_TOKENS, 4 * self.window)
        for start in range(0, len(ids), block):
            part = ids[start : start + block]
            self.open.append((key, part, start, len(ids)))
            self.size += len(part)
            if self.size >= block:
                yield from self._cut(False)

    def finish(self) -> Iterator[tuple]:
        if self.size:
            yield from self._cut(True)

    def _cut(self, all_of_it: bool) -> Iterator[tuple]:
        ids = np.concatenate([d[1] for d in self.open])
        ends = np.cumsum([len(d[1]) for d in self.open])
        ends = ends[[start + len(part) == total for _, part, start, total in self.open]]
        places, penalties = candidates(ids, ends, self.sentence, self.stride)
        cuts = [places[j] for j in best_cuts(places, penalties, self.window)]
        if all_of_it:
            left = len(ids) - (cuts[-1] if cuts else 0)
            # The rest, and a last window that is far from full, in binary.
            if cuts and left == 0 and cuts[-1] - (cuts[-2] if len(cuts) > 1 else 0) < self.window:
                cuts.pop()
            at = cuts[-1] if cuts else 0
            while at < len(ids):
                at += min(1 << (int(len(ids) - at).bit_length() - 1), self.window)
                cuts.append(at)
        yield from self._pieces(cuts)

    def _pieces(self, cuts: list[int]) -> Iterator[tuple]:
        """Hand out the documents up to the last cut, window by window."""
        rest, at, begin = deque(self.open), 0, 0
        for cut in cuts:
            while at < cut:
                key, ids, start, total = rest.popleft()
                taken = min(len(ids), cut - at)
                yield key, start, taken, ids[:taken].tobytes(), total, self.sequence, at - begin
                if taken < len(ids):
                    rest.appendleft((key, ids[taken:], start + taken, total))
                at += taken
            begin = cut
            self.sequence += 1
        self.open, self.size = list(rest), self.size - at


def pack(
    docs: DataFrame,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = 2048,
    end_id: int = 1,
    markers: bool = True,
) -> DataFrame:
    """Sequences of at most ``window`` tokens (a power of two), one row per piece.

    A document is its text's ids under the tokenizer file ``tokenizer``,
    without tokens put around it, then ``end_id``; a null or empty text is just
    ``end_id``. Marker strings in a text stand for their tokens, unless ``markers``
    is false. Each of its tokens lies in exactly one piece. Columns:
    ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id``, and ``offset`` in the sequence.

    Documents keep the order of their ids within each partition; repeated
    rows are packed each.
    """
    model = Path(tokenizer).read_text(encoding="utf-8")
    rows = docs.select(F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(text)).alias("text"))
    fields = [("start", "long"), ("length", "long"), ("ids", "binary"), ("doc_tokens", "long")]
    fields += [("sequence_id", "long"), ("offset", "long")]
    schema = T.StructType([rows.schema["doc_id"]])
    for name, kind in fields:
        schema = schema.add(name, kind)
    types = [to_arrow_type(f.dataType) for f in schema]

    def batch(pieces: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(list(c), t) for c, t in zip(zip(*pieces), types)]
        return pa.RecordBatch.from_arrays(columns, schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = kept_for_stage()
        encode = kept.get("encoder") or kept.setdefault("encoder", Encoder(model, markers))
        # Ids of different partitions lie far apart, and a task that runs
        # again gives the same ones.
        packer = Packer(window, encode.sentence_ends(), TaskContext.get().partitionId() << 36)
        end = np.array([end_id], dtype="<u4")
        for found in batches:
            for key, t in zip(found.column(0).to_pylist(), found.column(1)):
                pieces = list(packer.add(key, np.append(encode(t.as_py() or ""), end)))
                if pieces:
                    yield batch(pieces)
        pieces = list(packer.finish())
        if pieces:
            yield batch(pieces)

    ship_package(docs.sparkSession)
    return rows.sortWithinPartitions("doc_id", "text").mapInArrow(run, schema)
