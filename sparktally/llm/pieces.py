"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

One pass over a text visits the end of every piece that occurs in it, the longest first. Each
position keeps the last piece of the text up to there, and the ids are read backwards.

- Unigram models take the path with the highest total score.
- BPE models join the neighbours with the best score first. A text's pieces are those of BPE
  exactly when every two neighbours are what BPE makes of the two alone, so one piece fits at
  each position: the one that stays whole after the last piece before it.

Where no piece contains the end of one word and the start of the next, words are independent:
each distinct word is then segmented once per Python worker. Texts are taken as they are, as
by models with the identity normalization.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
# Added to the lowest piece score for a character that no piece covers.
UNKNOWN_PENALTY = 10.0
CACHED = 1_000_000
# Parts of a text that no piece reaches beyond: words, and in them runs of letters and of other
# characters, unless two neighbours are also in one of the few pieces that mix these.
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
LETTER, OTHER = r"[^\W_]", rf"(?:[^\w{SPACE}]|_)"
RUN = re.compile(f"{SPACE}+(?:{LETTER}+|{OTHER}+)?|{LETTER}+|{OTHER}+")
MIXED = re.compile(f"(?=({LETTER}{OTHER}|{OTHER}{LETTER}))")
MOST_BRIDGES = 16


class Pieces(NamedTuple):
    """Vocabulary of a model: texts by id, the automaton, byte pieces and the unknown id.

    BPE models also have the order of their merges, and ``fits`` remembers for each piece what it
    can follow.
    """

    texts: list[str]
    automaton: ahocorasick.Automaton
    singles: frozenset[str]
    byte_ids: list[int]
    byte_of: dict[int, int]
    unknown: int
    unknown_score: float
    separable: bool
    bridges: list[str] | None
    merges: Merges | None
    fits: list[dict[int | str | None, bool]]


def load_pieces(model: bytes) -> Pieces:
    """Reads the vocabulary and scores of a serialized model."""
    p = sentencepiece.SentencePieceProcessor(model_proto=model)
    trainer = sentencepiece_model_pb2.ModelProto.FromString(model).trainer_spec
    is_bpe = trainer.model_type == trainer.BPE
    texts = [p.id_to_piece(i) for i in range(p.get_piece_size())]
    normal = [i for i in range(len(texts)) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
    automaton = ahocorasick.Automaton()
    for i in normal:
        automaton.add_word(texts[i], (len(texts[i]), i, p.get_score(i)))
    automaton.make_automaton()
    byte_of = {texts[i]: i for i in range(len(texts)) if p.is_byte(i)}
    byte_ids = [byte_of[f"<0x{b:02X}>"] for b in range(256)] if byte_of else []
    # Without byte pieces, unknown characters of both kinds can be one piece.
    bridges = sorted({b for i in normal for b in MIXED.findall(texts[i])})
    separable = not any(SPACE in texts[i].lstrip(SPACE) for i in normal)
    bridges = bridges if separable and byte_ids and len(bridges) <= MOST_BRIDGES else None
    return Pieces(texts, automaton, frozenset(texts[i] for i in normal if len(texts[i]) == 1),
                  byte_ids, {i: b for b, i in enumerate(byte_ids)}, p.unk_id(),
                  min((p.get_score(i) for i in normal), default=0.0) - UNKNOWN_PENALTY,
                  separable, bridges,
                  Merges({texts[i]: p.get_score(i) for i in normal}) if is_bpe else None, [{} for _ in texts])


class Merges(dict):
    """How BPE makes its pieces: ``merges[piece]`` is when it does (-1 for a character) and the two parts it joins last.

    Pieces join in the order of their scores. A piece that BPE never makes has no parts. Parts are
    looked up when first needed.
    """

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        order = {score: i for i, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: order[score] for piece, score in scores.items()}
        # Shortest pieces that share their score with others: where they occur, places decide as well.
        shared = Counter(scores.values())
        self.tied: list[str] = []
        for piece in sorted((p for p, s in scores.items() if shared[s] > 1 and len(p) > 1), key=len):
            if not any(t in piece for t in self.tied):
                self.tied.append(piece)

    def __missing__(self, piece: str) -> tuple[int, str, str]:
        if len(piece) == 1:
            made = -1, "", ""
        else:
            halves = [(piece[:i], piece[i:]) for i in range(1, len(piece))]
            whole = lambda part: len(part) == 1 or part in self.ranks and self[part][1] != ""
            made = next(((self.ranks[piece], a, b) for a, b in halves if whole(a) and whole(b) and self.apart(a, b, self.ranks[piece])),
                        (self.ranks[piece], "", ""))
        self[piece] = made
        return made

    def apart(self, a: str, b: str, until: float = np.inf) -> bool:
        """Whether BPE makes ``a`` and ``b`` of the two together, up to the merge with rank ``until``.

        Undoes the merges next to the border, the latest first. At none of these moments may the
        two parts at the border have been better to join than what was joined instead.
        """
        if any(t in a + b for t in self.tied):
            return self.merge(a + b)[-1] == b if until == np.inf else self.merge(a) == [a] and self.merge(b) == [b]
        limit = until
        while True:
            joined = self.ranks.get(a + b)
            if joined is not None and joined < limit:
                return False
            one, other = self[a], self[b]
            if one[0] > other[0]:
                limit, a = min(limit, one[0]), one[2]
            elif other[0] >= 0:
                # Of two equal unions the left one comes first.
                limit, b = min(limit, other[0] + 0.5), other[1]
            else:
                return True

    def merge(self, text: str) -> list[str]:
        """Joins the neighbours whose union comes first, the leftmost of equals, until no union is a piece."""
        parts = list(text)
        while True:
            unions = [self.ranks.get(a + b, np.inf) for a, b in pairwise(parts)]
            best = min(unions, default=np.inf)
            if best == np.inf:
                return parts
            i = unions.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]


def merged_path(pieces: Pieces, text: str) -> list[int | str | None]:
    """The last piece of every beginning of the text, by the order of merges; a character that no piece covers stands for itself."""
    texts, fits, merges = pieces.texts, pieces.fits, pieces.merges
    last, done = [None, *text], 0
    for end, (size, piece, _) in pieces.automaton.iter(text):
        end += 1
        if end != done:
            before = last[end - size]
            fit = fits[piece].get(before)
            if fit is None:
                own, other = texts[piece], before if before.__class__ is not int else texts[before]
                fit = fits[piece][before] = (size == 1 or merges[own][1] != "") and (before is None or merges.apart(other, own))
            if fit:
                last[end], done = piece, end
    return last


def best_path(pieces: Pieces, text: str) -> list[int | str | None]:
    """The last piece of every beginning of the text, by the highest total score; an unknown character stands for itself."""
    best, last, at = [0.0] + [-np.inf] * len(text), [None, *text], 0

    def settle(end: int) -> None:
        """Lets characters without a piece of their own be passed, up to ``end``."""
        for i in range(at, end):
            if text[i] not in pieces.singles and best[i] + pieces.unknown_score > best[i + 1]:
                best[i + 1], last[i + 1] = best[i] + pieces.unknown_score, text[i]

    for end, (size, piece, score) in pieces.automaton.iter(text):
        if end > at:
            settle(end)
            at = end
        total = best[end + 1 - size] + score
        if total > best[end + 1]:
            best[end + 1], last[end + 1] = total, piece
    settle(len(text))
    return last


def segment(pieces: Pieces, text: str) -> list[int]:
    """Ids of a text in which spaces are already marked."""
    last = best_path(pieces, text) if pieces.merges is None else merged_path(pieces, text)
    ids, end = [], len(text)
    while end:
        piece = last[end]
        if piece.__class__ is int:
            ids.append(piece)
            end -= len(pieces.texts[piece])
            continue
        if pieces.byte_ids:
            ids += [pieces.byte_ids[b] for b in reversed(piece.encode("utf-8", "surrogatepass"))]
        elif not ids or ids[-1] != pieces.unknown:  # a run of unknown characters is one piece
            ids.append(pieces.unknown)
        end -= 1
    return ids[::-1]


class Words(dict):
    """Ids of words as 32-bit numbers; a word is segmented when first asked for, and remembered.

    ``lossy`` holds the words that their ids do not give back.
    """

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces, self.lossy = pieces, set()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
            for found in self.pieces.fits:
                found.clear()
        bridges = self.pieces.bridges
        runs = [] if bridges is None or any(b in word for b in bridges) else RUN.findall(word)
        if len(runs) > 1:
            data, whole = b"".join(map(self.__getitem__, runs)), self.lossy.isdisjoint(runs)
        else:
            ids = segment(self.pieces, word)
            data, whole = np.array(ids, dtype=np.int32).tobytes(), spelled(self.pieces, ids) == word
        if not whole:
            self.lossy.add(word)
        self[word] = data
        return data


def encode(text: str | None, known: Words) -> tuple[bytes, bool]:
    """Ids of a text as 32-bit numbers, and whether decoding them gives the text back."""
    if not text:
        return b"", True
    marked = SPACE + text.replace(" ", SPACE)
    words = WORD.findall(marked) if known.pieces.separable else [marked]
    return b"".join(map(known.__getitem__, words)), SPACE not in text and known.lossy.isdisjoint(words)


def spelled(pieces: Pieces, ids: list[int]) -> str:
    """The pieces joined; bytes that are no UTF-8 become replacement characters."""
    byte_of = pieces.byte_of
    if byte_of.keys().isdisjoint(ids):
        return "".join(map(pieces.texts.__getitem__, ids))
    return b"".join(bytes([byte_of[i]]) if i in byte_of else pieces.texts[i].encode() for i in ids).decode("utf-8", "replace")


def decode(pieces: Pieces, ids: list[int]) -> str:
    """The text that the ids stand for."""
    return spelled(pieces, ids).replace(SPACE, " ")[1:]


_workers: dict[int, Words] = {}


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_pieces, ids, restored`` for every row of ``docs``.

    ``restored`` tells whether decoding the ids gives the text back. Null texts are
    empty and have no ids. A text that itself contains U+2581 is restored with spaces there.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(model.value)
        if key not in _workers:
            _workers.clear()
            _workers[key] = Words(load_pieces(model.value))
        known = _workers[key]
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                found = [encode(t, known) for t in batch.column(1).to_pylist()]
                sizes = np.array([len(ids) // 4 for ids, _ in found], dtype=np.int64)
                ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                ids = np.frombuffer(b"".join([ids for ids, _ in found]), dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes), pa.ListArray.from_arrays(ends, ids), pa.array([whole for _, whole in found])],
                    names=["doc_id", "n_pieces", "ids", "restored"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_pieces long, ids array<int>, restored boolean")
