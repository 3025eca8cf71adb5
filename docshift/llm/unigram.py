"""SentencePiece encoding and decoding by a unigram model: the most probable pieces by Viterbi over a double-array trie.

Spaces become a visible mark and the text gets one in front. Every cut of the text into pieces has the sum of their log
scores; the best cut wins, and of equal ones that with the longer last piece. A character that no piece covers costs more
than any piece and is written as its UTF-8 bytes. Decoding joins the pieces, turns byte pieces back into bytes and marks
into spaces, and drops the space in front.

No piece continues over a space that follows another character, nor over a line break, so a text is cut there, and each
distinct part is solved once per task. The parts of a batch are solved together: numpy walks the trie from all their characters at once
and then takes one step of the Viterbi recursion for all parts at a time. A long part without spaces is solved in
stretches side by side, so that time and memory stay small whatever its length.

Defined results: a null or empty text has no pieces; decoding gives it back as an empty text. A mark inside a text is read
as a space. Byte pieces that form no valid UTF-8 decode to the replacement character.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm.common import read_table

SPACE = "▁"
#: What an uncovered character scores below the worst piece.
UNCOVERED = 10.0
NEVER = -(2**60)
#: Distinct parts a task remembers, characters solved together, and texts encoded together.
REMEMBERED, CHARACTERS_AT_ONCE, TEXTS_AT_ONCE = 300_000, 60_000, 200
#: Letters from which a part counts as long, letters of a stretch, and stretches solved side by side.
LONG, STRETCH, SIDE_BY_SIDE = 4_096, 512, 128


@dataclass
class Trie:
    """A double-array trie: the child of node s by letter code c is base[s] + c, if check there is s."""

    codes: np.ndarray  # letter code by code point, 0 for letters of no piece
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # id of the piece that ends at a node, or -1
    depth: int

    @classmethod
    def of(cls, pieces: dict[str, int]) -> Trie:
        alphabet = sorted({ord(c) for p in pieces for c in p})
        codes = np.zeros(0x110000, np.int32)
        codes[alphabet] = np.arange(1, len(alphabet) + 1)
        children: list[dict[int, int]] = [{}]
        ends = {}
        for piece, number in pieces.items():
            node = 0
            for c in piece:
                code = int(codes[ord(c)])
                if code not in children[node]:
                    children[node][code] = len(children)
                    children.append({})
                node = children[node][code]
            ends[node] = number
        # Each node's children go to the first place where all of them fit.
        size = len(children) + 2 * len(alphabet) + 2
        base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        used = np.zeros(size, bool)
        place = {0: 0}
        used[0] = True
        free = 1
        todo = [0]
        while todo:
            node = todo.pop()
            wanted = np.array(sorted(children[node]), np.int64)
            if not len(wanted):
                continue
            while used[free]:
                free += 1
            start = max(free - int(wanted[0]), 0)
            while True:
                if start + wanted[-1] >= len(used):
                    more = len(used)
                    used = np.append(used, np.zeros(more, bool))
                    base, check, piece = (np.append(x, np.full(more, -1, np.int32)) for x in (base, check, piece))
                if not used[start + wanted].any():
                    break
                start += 1
            at = place[node]
            base[at] = start
            used[start + wanted] = True
            check[start + wanted] = at
            for code, child in children[node].items():
                place[child] = start + code
                piece[start + code] = ends.get(child, -1)
                todo.append(child)
        last = int(np.flatnonzero(used)[-1]) + len(alphabet) + 2
        pad = max(0, last - len(base))
        base, check, piece = (np.append(x, np.full(pad, -1, np.int32))[:last] for x in (base, check, piece))
        return cls(codes, base, check, piece, max(map(len, pieces), default=0))

    def walk(self, letters: np.ndarray) -> np.ndarray:
        """found[i, n]: the piece that covers exactly n + 1 letters from i on, or -1. Letters of code 0 end every walk."""
        found = np.full((len(letters), self.depth), -1, np.int32)
        start, node = np.arange(len(letters)), np.zeros(len(letters), np.int32)
        for n in range(self.depth):
            inside = start + n < len(letters)
            start, node = start[inside], node[inside]
            code = letters[start + n]
            step = self.base[node] + code
            valid = (code > 0) & (step >= 0) & (step < len(self.check))
            valid[valid] = self.check[step[valid]] == node[valid]
            start, node = start[valid], step[valid]
            found[start, n] = self.piece[node]
        return found


class UnigramModel:
    """Encodes and decodes with pieces and their log scores; ``byte_ids`` are the ids of the 256 byte pieces."""

    def __init__(self, pieces: list[str], scores: Iterable[float], byte_ids: list[int], special: set[int]) -> None:
        self.byte_ids = np.array(byte_ids, np.int32)
        left_out = special | set(byte_ids)
        #: In millionths, as whole numbers add up alike in any order.
        self.scores = np.round(np.array(list(scores)) * 1e6).astype(np.int64)
        ordinary = [i for i in range(len(pieces)) if i not in left_out]
        self.uncovered = self.scores[ordinary].min() - int(UNCOVERED * 1e6)
        spelled = {pieces[i].replace(SPACE, " "): i for i in ordinary}
        if any(re.search("[^ ] ", piece) for piece in spelled):
            raise ValueError("the model has pieces that run on into the next word")
        self.part = re.compile(" *[^ ]+| +" if any("\n" in piece for piece in spelled) else " *[^ \n]+|\n| +")
        self.trie = Trie.of(spelled)
        self.bytes = [b"" if i in special else pieces[i].replace(SPACE, " ").encode() for i in range(len(pieces))]
        for value, i in enumerate(byte_ids):
            self.bytes[i] = bytes([value])
        self.known: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> UnigramModel:
        """The pieces of a SentencePiece file with byte pieces.

        A unigram file holds log scores. A file made by merging holds only the order in which its pieces were made, which
        follows their frequency: their scores are the logarithms that Zipf's law gives for that order.
        """
        file = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(file.get_piece_size())
        pieces, scores = [file.id_to_piece(i) for i in numbers], np.array([file.get_score(i) for i in numbers])
        by_byte = {pieces[i]: i for i in numbers if file.is_byte(i)}
        byte_ids = [by_byte[f"<0x{value:02X}>"] for value in range(256)]
        special = {i for i in numbers if file.is_control(i) or file.is_unknown(i) or file.is_unused(i)}
        ordinary = np.array([i not in special and not file.is_byte(i) for i in numbers])
        if (scores[ordinary] == np.round(scores[ordinary])).all():
            order = np.empty(ordinary.sum(), np.int64)
            order[np.argsort(-scores[ordinary], kind="stable")] = np.arange(len(order))
            total = math.log(sum(1 / (rank + 2.7) for rank in range(len(order))))
            scores[ordinary] = -np.log(order + 2.7) - total
        return cls(pieces, scores, byte_ids, special)

    def solve(self, parts: list[str]) -> list[bytes]:
        """The best pieces of each part, as 32-bit ids."""
        lengths = np.array([len(p) for p in parts])
        # A letter of code 0 between parts keeps pieces from running over.
        codes = np.frombuffer("\0".join(parts).encode("utf-32-le"), np.uint32)
        letters = self.trie.codes[codes]
        first = np.concatenate(([0], np.cumsum(lengths + 1)[:-1]))
        letters[(first + lengths)[:-1]] = 0
        found = self.trie.walk(letters)
        cost = np.where(found >= 0, self.scores[found], NEVER)
        cost[:, 0] = np.where(found[:, 0] >= 0, cost[:, 0], self.uncovered)
        # best[i]: score of the best cut of the letters before i within its part; size[i]: length of its last piece.
        best, size = np.zeros(len(codes) + 1, np.int64), np.zeros(len(codes) + 1, np.int32)
        by_length = np.argsort(-lengths, kind="stable")
        shorter = np.searchsorted(-lengths[by_length], -np.arange(lengths.max() + 2), "right")
        for end in range(1, lengths.max() + 1):
            here = first[by_length[: shorter[end]]] + end
            n = np.arange(min(end, self.trie.depth), 0, -1)
            totals = best[here[:, None] - n] + cost[here[:, None] - n, n - 1]
            choice = totals.argmax(axis=1)
            best[here], size[here] = totals[np.arange(len(here)), choice], n[choice]
        return self._follow(codes, first, lengths, size, found)

    def _follow(
        self, codes: np.ndarray, first: np.ndarray, lengths: np.ndarray, size: np.ndarray, found: np.ndarray
    ) -> list[bytes]:
        """The ids of every part, following last pieces back from the parts' ends."""
        part, end = np.arange(len(first)), first + lengths
        steps = []
        while len(part):
            n = size[end]
            end = end - n
            steps.append((part, end, found[end, n - 1]))
            more = end > first[part]
            part, end = part[more], end[more]
        part, start, ids = (np.concatenate(x) for x in zip(*steps, strict=True))
        order = np.argsort(start)
        part, start, ids = part[order], start[order], ids[order]
        ids, lengths = self._spell_uncovered(codes[start], ids)
        part = np.repeat(part, lengths)
        ends = 4 * np.cumsum(np.bincount(part, minlength=len(first)))
        flat = ids.astype(np.int32).tobytes()
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _spell_uncovered(self, codes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``ids`` with the byte pieces of a letter, given by its code point, for each id below 0; and how many each id became."""
        lengths = np.ones(len(ids), np.int64)
        missing = np.flatnonzero(ids < 0)
        if not len(missing):
            return ids, lengths
        spelled = [self.byte_ids[list(chr(c).encode())] for c in codes[missing]]
        lengths[missing] = [len(x) for x in spelled]
        ids = np.repeat(ids, lengths)
        ids[ids < 0] = np.concatenate(spelled)
        return ids, lengths

    def solve_long(self, part: str) -> bytes:
        """The best pieces of one long part, as 32-bit ids: the same as :meth:`solve` finds.

        The scores at the end of a stretch depend on nothing before it but the scores at the last few letters. So all
        stretches are first solved at once, for each of these letters as the only start; then the true scores are handed
        from stretch to stretch, and a second run from them finds the last piece before every letter.
        """
        depth = self.trie.depth
        stretch = max(STRETCH, depth)
        codes = np.frombuffer(part.encode("utf-32-le"), np.uint32)
        letters = self.trie.codes[codes]
        size, last = np.zeros(len(codes) + 1, np.int32), np.zeros(len(codes) + 1, np.int32)
        alone = np.where(np.eye(depth, dtype=bool), 0, NEVER)[:, None]
        scores = alone[-1, 0]  # of the cuts before the last letters; the text begins with the only one
        for low in range(0, len(codes), stretch * SIDE_BY_SIDE):
            some = min(len(codes) - low, stretch * SIDE_BY_SIDE)
            # Row i, column j: the piece of depth - j letters that ends with letter low + i.
            before = min(low, depth - 1)
            found = self.trie.walk(letters[low - before : low + some])
            row = np.arange(some)[:, None] + before - np.arange(depth - 1, -1, -1)
            ending = np.where(row >= 0, found[np.maximum(row, 0), np.arange(depth - 1, -1, -1)], -1)
            stretches = -(-some // stretch)
            cost = np.full((stretches * stretch, depth), NEVER)
            cost[:some] = np.where(ending >= 0, self.scores[ending], NEVER)
            cost[:some, -1] = np.where(ending[:, -1] >= 0, cost[:some, -1], self.uncovered)
            cost[some:, -1] = 0
            cost = cost.reshape(stretches, stretch, depth)

            effect = self._run(np.broadcast_to(alone, (depth, stretches, depth)), cost)[0]
            starts = []
            for i in range(stretches):
                starts.append(scores)
                scores = (scores[:, None] + effect[:, i]).max(axis=0)
            choice = self._run(np.array(starts)[None], cost)[1].reshape(-1)[:some]
            size[low + 1 : low + some + 1] = depth - choice
            last[low + 1 : low + some + 1] = ending[np.arange(some), choice]
        ends, end, sizes = [], len(codes), size.tolist()
        while end:
            ends.append(end)
            end -= sizes[end]
        ends = np.array(ends[::-1])
        return self._spell_uncovered(codes[ends - size[ends]], last[ends])[0].astype(np.int32).tobytes()

    @staticmethod
    def _run(starts: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The scores at the last letters of each stretch, and the column of ``cost`` chosen at every letter.

        ``starts`` holds, per start and stretch, the scores at the letters before it.
        """
        runs, stretches, depth = starts.shape
        length = cost.shape[1]
        best = np.empty((depth + length, runs, stretches), np.int64)
        best[:depth] = starts.transpose(2, 0, 1)
        choice = np.empty((runs, stretches, length), np.int16)
        by_letter = np.ascontiguousarray(cost.transpose(1, 2, 0))
        for i in range(length):
            totals = best[i : i + depth] + by_letter[i][:, None]
            best[i + depth] = totals.max(axis=0)
            if runs == 1:
                choice[:, :, i] = totals.argmax(axis=0)
        return best[length:].transpose(1, 2, 0), choice

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of whole texts."""
        cut = [self.part.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = sorted(set().union(*cut) - self.known.keys(), key=len)
        long = []
        while new and len(new[-1]) >= LONG:
            long.append(new.pop())
            self.known[long[-1]] = self.solve_long(long[-1])
        while new:
            taken, size = 1, len(new[-1])
            while taken < len(new) and size + len(new[-1 - taken]) <= CHARACTERS_AT_ONCE:
                size += len(new[-1 - taken])
                taken += 1
            self.known.update(zip(new[-taken:], self.solve(new[-taken:]), strict=True))
            del new[-taken:]
        encoded = [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32) for parts in cut]
        for part in long:  # too large to remember
            del self.known[part]
        return encoded

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids."""
        text = b"".join([self.bytes[i] for i in ids]).decode("utf-8", "replace")
        return text.removeprefix(" ")


def encode_with(model: UnigramModel) -> Callable[[Column], Column]:
    """A column function: text -> struct(piece_ids, restored), the latter true if decoding gives the text back."""

    @F.arrow_udf("piece_ids array<int>, restored boolean")
    def encode(texts: pa.Array) -> pa.Array:
        parts, restored = [], []
        for low in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts[low : low + TEXTS_AT_ONCE].to_pylist()
            ids = model.encode(some)
            restored += [model.decode(i.tolist()) == (text or "") for i, text in zip(ids, some, strict=True)]
            ends = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(ends, np.concatenate(ids)))
        ids = pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([ids, pa.array(restored, pa.bool_())], ["piece_ids", "restored"])

    return encode


def decode_with(model: UnigramModel) -> Callable[[Column], Column]:
    """A column function: piece ids -> text."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([model.decode(() if i is None else i.tolist()) for i in ids], dtype=object)

    return decode


def encode_texts(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """doc_id, piece_ids, n_pieces and whether decoding the ids gives the text back, one row per document."""
    encoded = docs.select("doc_id", encode_with(model)("text").alias("found"))
    return encoded.select(
        "doc_id", "found.piece_ids", F.size("found.piece_ids").alias("n_pieces"), "found.restored"
    )


def load_document_model(tokenizer_dir: str | None = None) -> UnigramModel:
    """The model of ``piece_bpe_32k.model`` in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    return UnigramModel.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of every document."""
    return encode_texts(read_table(spark, sf_dir, "documents"), load_document_model())


def encode_kept_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents that reach this step."""
    return encode_texts(docs, load_document_model())
