"""Encoding text into SentencePiece ids, and back.

The corpus' common words are encoded once each, with joins.  A word's substrings up to
the longest piece are looked up in the piece table; the matches are the edges of the
word's lattice, and a fold over them keeps the best path to each position (Viterbi).
Every task gets their ids by a broadcast.  Most distinct words are rare, though, and
sending each one to be encoded and back costs more than its lattice: rare words, and long
ones as in scripts without spaces, take the same steps where their text is read.
Characters without a piece become their UTF-8 bytes.  A word is a run of letters or
a run of other characters, with all spaces before it, since pieces don't mix the two.
Runs of spaces, as in indented code and aligned tables, have pieces of their own.

Path scores are sums of log-probabilities, as in a unigram model.  A BPE model's file
holds ranks instead of probabilities.  There the path with the fewest pieces wins, and of
those the one whose pieces were merged first.  That is what merging gives for most
words, but not for all; both decode to the same text.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancemeter.llm.tables import documents, stored

MARK = "▁"  # stands for a space
LONG_WORD = 64  # characters; the lattice of a longer word isn't built with joins
COMMON_WORDS = 1 << 17  # words whose ids every task gets, at most
RARE_WORDS = 1 << 17  # others that a task remembers at a time
TEXTS_AT_ONCE = 256  # whose new words are encoded together
MARK_BITS = 20  # of a substring's key, by which most that aren't pieces are told
LATTICE_WORDS = 40_000  # words whose edges one task groups, about, so that they fit its memory
UNKNOWN_PENALTY = 10.0
RANK_STEP = 1e-6  # between the scores of neighbouring ranks

# An edge is one number: where it stops, its cost in steps of a common unit, where it starts, and its piece.
# A way to a position is the same without the stop, with the cost of the whole way.
START_BITS, COST_BITS, ID_BITS = 7, 25, 24
COST_AT = START_BITS + ID_BITS
STOP_AT = COST_BITS + COST_AT
NO_EDGE = 1 << 61  # more than any way costs
FIRST_UNKNOWN = 1 << 23  # from here on an id says at which place a character without a piece stands

# Digits, signs and punctuation, but no space; ranges that Java and Python read alike.
_SIGNS = r"\x00-\x1F\x21-\x40\x5B-\x60\x7B-\xA9\xAB-\xB4\xB6-\xB9\xBB-\xBF\u2000-\u206F"
_WORD = rf" *[^ {_SIGNS}]+| *[{_SIGNS}]+| +"
_SPACED = r" *[^ ]+| +"  # for models with pieces that mix letters and signs


@dataclass
class PieceModel:
    """The pieces with their scores, which add up along a path, and the ids of the 256 bytes."""

    pieces: list[tuple[str, int, float]]
    byte_ids: list[int]
    texts: list[bytes]  # what each id decodes to
    word: str  # pattern of the words that no piece reaches across


def read_model(path: str) -> PieceModel:
    """Read a SentencePiece model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    names = [model.id_to_piece(i) for i in ids]
    special = [model.is_control(i) or model.is_unknown(i) for i in ids]
    byte_ids = [i for i in ids if model.is_byte(i)]
    plain = [i for i in ids if not special[i] and not model.is_byte(i) and MARK not in names[i].lstrip(MARK)]
    scores = {i: model.get_score(i) for i in plain}
    ranked = all(s == int(s) for s in scores.values())
    # Runs of spaces have a score far below all ranks; they count as the last rank.
    pieces = [(names[i], i, -1 + RANK_STEP * max(s, -len(names)) if ranked else s) for i, s in scores.items()]
    texts = [b"" if s else n.replace(MARK, " ").encode() for n, s in zip(names, special)]
    for value, i in enumerate(byte_ids):
        texts[i] = bytes([value])
    whole = all(re.fullmatch(_WORD, name.replace(MARK, " ")) for name, _, _ in pieces)
    return PieceModel(pieces, byte_ids, texts, _WORD if whole else _SPACED)


def _words(pattern: str):
    """Cuts a text, which starts as if after a space, into words; an empty text has none."""
    cut = re.compile(pattern).findall
    return lambda text: cut(" " + text.replace(MARK, " ")) if text else []


def _costs(model: PieceModel) -> tuple[dict[str, tuple[int, int]], int]:
    """Each piece's id and cost, and the cost of a character without a piece, in whole steps."""
    scores = [score for _, _, score in model.pieces]
    # Scores are logarithms, 0 at most; a model with higher ones counts costs from its best.
    base, unknown = max(0.0, *scores), min(scores) - UNKNOWN_PENALTY
    unit = max(RANK_STEP, (base - unknown) / ((1 << COST_BITS) - 1))
    return {piece: (i, round((base - s) / unit)) for piece, i, s in model.pieces}, round((base - unknown) / unit)


def _longer(keys: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Keys of substrings that have one more letter."""
    return (keys + letters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ (keys >> np.uint64(29))


class _WordIds(dict):
    """The ids of words as bytes.  A word that is missing is encoded when it is asked for."""

    def __init__(self, model: PieceModel, words: dict[str, bytes]):
        super().__init__(words)
        self.costs, self.unknown = _costs(model)
        self.longest, self.byte_ids = max(map(len, self.costs)), model.byte_ids
        letters = np.array(list(self.costs)).view("<u4").reshape(len(self.costs), -1)
        sizes, keys = np.array([len(p) for p in self.costs]), np.zeros(len(self.costs), np.uint64)
        for k in range(self.longest):
            keys = np.where(k < sizes, _longer(keys, letters[:, k]), keys)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.priced = np.array([(cost << COST_AT) + i for i, cost in self.costs.values()])[order]
        self.marks = np.zeros(1 << MARK_BITS, bool)
        self.marks[self.keys >> np.uint64(64 - MARK_BITS)] = True

    def learn(self, words: Iterable[str]) -> None:
        """Encode many words at once.  Long words and those with characters without a piece wait until they are asked for."""
        by_length: dict[int, list[str]] = {}
        for word in words:
            if word not in self and len(word) <= LONG_WORD:
                by_length.setdefault(len(word), []).append(word)
        for length, group in by_length.items():
            ids, counts = self._cheapest(length, group)
            data, width = ids.tobytes(), 4 * length
            plain = (ids.max(axis=1) < FIRST_UNKNOWN).tolist()
            for i, (word, n) in enumerate(zip(group, counts.tolist())):
                if plain[i]:
                    self[word] = data[(i + 1) * width - 4 * n:(i + 1) * width]

    def _cheapest(self, length: int, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of one length, a row each with the last id in the last column, and how many there are."""
        letters = np.array([w.replace(" ", MARK) for w in words], f"<U{length}").view("<u4").reshape(-1, length)
        rows, starts = np.arange(len(words)), np.arange(length)
        keys, edges = np.zeros(letters.shape, np.uint64), []
        for size in range(1, min(self.longest, length) + 1):
            keys = _longer(keys[:, :length - size + 1], letters[:, size - 1:])
            edge = np.full(keys.shape, NO_EDGE)
            if size == 1:
                edge[:] = (self.unknown << COST_AT) + FIRST_UNKNOWN + starts
            at = np.nonzero(self.marks[keys >> np.uint64(64 - MARK_BITS)])
            place = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
            edge[at] = np.where(self.keys[place] == keys[at], self.priced[place], edge[at])
            edges.append(edge + (starts[:edge.shape[1]] << ID_BITS))
        ways = np.zeros((length + 1, len(words)), np.int64)
        for stop in range(1, length + 1):
            ways[stop] = np.min([
                (ways[stop - size] & (-1 << COST_AT)) + edges[size - 1][:, stop - size]
                for size in range(1, min(self.longest, stop) + 1)
            ], axis=0)
        ids, counts = np.zeros(letters.shape, "<i4"), np.zeros(len(words), np.int64)
        at = np.full(len(words), length)
        while len(rows):
            way = ways[at, rows]
            counts[rows] += 1
            ids[rows, length - counts[rows]] = way & ((1 << ID_BITS) - 1)
            at = (way >> ID_BITS) & ((1 << START_BITS) - 1)
            rows, at = rows[at > 0], at[at > 0]
        return ids, counts

    def __missing__(self, word: str) -> bytes:
        ids = self.path(word)
        self[word] = found = pack(f"<{len(ids)}i", *ids)
        return found

    def path(self, word: str) -> list[int]:
        """The best path through a word of any length, found with one step back per position."""
        costs, marked = self.costs, word.replace(" ", MARK)
        best, back = [0], [0]
        for stop in range(1, len(marked) + 1):
            least, start = best[-1] + costs.get(marked[stop - 1], (0, self.unknown))[1], stop - 1
            for k in range(stop - 2, max(0, stop - self.longest) - 1, -1):
                found = costs.get(marked[k:stop])
                if found and best[k] + found[1] <= least:
                    least, start = best[k] + found[1], k
            best.append(least)
            back.append(start)
        path, stop = [], len(marked)
        while stop:
            piece = marked[back[stop]:stop]
            path.append([costs[piece][0]] if piece in costs else [self.byte_ids[b] for b in piece.encode()])
            stop = back[stop]
        return [i for ids in reversed(path) for i in ids]


def _short_word_ids(words: DataFrame, model: PieceModel) -> DataFrame:
    """word, ids by joins: edges are looked up, grouped by word and folded into the cheapest path."""
    costs, unknown = _costs(model)
    longest = max(map(len, costs))
    table = words.sparkSession.createDataFrame(
        [(piece, (cost << COST_AT) + i) for piece, (i, cost) in costs.items()], "piece string, priced long"
    )
    unmatched = (unknown << COST_AT) + FIRST_UNKNOWN
    places = words.select("word", F.translate("word", " ", MARK).alias("marked"))
    starts = places.select("word", "marked", F.explode(F.sequence(F.lit(0), F.length("marked") - 1)).alias("start"))
    stops = F.sequence(F.col("start") + 1, F.least(F.length("marked"), F.col("start") + longest))
    edges = starts.select("word", "marked", "start", F.explode(stops).alias("stop"))
    piece = F.substring("marked", F.col("start") + 1, F.col("stop") - F.col("start"))
    edges = edges.select("word", "start", "stop", piece.alias("piece"))
    # The piece table is as large as the vocabulary, whatever the corpus.
    edges = edges.join(F.broadcast(table), "piece", "left").where("priced is not null or stop = start + 1")
    place = F.shiftleft(F.col("stop").cast("long"), STOP_AT) + F.shiftleft(F.col("start").cast("long"), ID_BITS)
    edge = place + F.coalesce("priced", F.lit(unmatched) + F.col("start"))
    lattice = edges.select("word", edge.alias("edge")).groupBy("word").agg(F.sort_array(F.collect_list("edge")).alias("edges"))

    def extend(best: Column, e: Column) -> Column:
        """``best`` has for each position the cheapest way there.  Edges come in the order of their stops."""
        start = F.shiftright(e, ID_BITS).bitwiseAND((1 << START_BITS) - 1).cast("int")
        cost_so_far = F.get(best, start).bitwiseAND(-1 << COST_AT)
        way = cost_so_far + e.bitwiseAND((1 << STOP_AT) - 1)
        stop = F.shiftright(e, STOP_AT).cast("int")
        # There may be no way to the stop yet; nulls don't count as least.
        return F.concat(F.slice(best, F.lit(1), stop), F.array(F.least(way, F.get(best, stop))))

    ways = lattice.select("word", F.aggregate("edges", F.array(F.lit(0).cast("long")), extend).alias("ways"))

    def step_back(path: Column, position: Column) -> Column:
        """``path`` has the position reached so far and the pieces after it."""
        way = F.get("ways", position)
        start = F.shiftright(way, ID_BITS).bitwiseAND((1 << START_BITS) - 1).cast("int")
        piece_id = way.bitwiseAND((1 << ID_BITS) - 1).cast("int")
        moved = F.struct(start.alias("at"), F.concat(F.array(piece_id), path["ids"]).alias("ids"))
        return F.when(path["at"] == position, moved).otherwise(path)

    last = F.size("ways") - 1
    end = F.struct(last.alias("at"), F.array().cast("array<int>").alias("ids"))
    paths = ways.select("word", F.aggregate(F.sequence(last, F.lit(1), F.lit(-1)), end, step_back)["ids"].alias("ids"))
    byte_ids = F.array(*map(F.lit, model.byte_ids))

    def spelled(i: Column) -> Column:
        """The bytes of the character at a place that has no piece; any other id is itself."""
        raw = F.hex(F.encode(F.substring(F.translate("word", " ", MARK), i - FIRST_UNKNOWN + 1, F.lit(1)), "UTF-8"))
        each = F.sequence(F.lit(1), F.length(raw) - 1, F.lit(2))
        own = F.transform(each, lambda k: F.get(byte_ids, F.conv(F.substring(raw, k, F.lit(2)), 16, 10).cast("int")))
        return F.when(i < FIRST_UNKNOWN, F.array(i)).otherwise(own)

    known = F.array_max("ids") < FIRST_UNKNOWN
    return paths.select("word", F.when(known, F.col("ids")).otherwise(F.flatten(F.transform("ids", spelled))).alias("ids"))


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """word, ids for a table of distinct words, each with the spaces before it."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def encode_long(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordIds(shared.value, {})
        for rows in batches:
            yield pd.DataFrame({"word": rows["word"], "ids": [known.path(word) for word in rows["word"]]})

    short = _short_word_ids(words.where(F.length("word") <= LONG_WORD), model)
    long = words.where(F.length("word") > LONG_WORD).select("word")
    return short.union(long.mapInPandas(encode_long, "word string, ids array<int>"))


def _common_words(texts: DataFrame, pattern: str) -> DataFrame:
    """The words that occur most, COMMON_WORDS at most."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, found = _words(pattern), Counter()

        def repeated() -> pd.DataFrame:
            # Encoding a word where it stands costs no more than counting it here, if it comes once.
            rows = [(word, n) for word, n in found.items() if n > 1 and len(word) <= LONG_WORD]
            return pd.DataFrame(rows, columns=["word", "count"])

        for rows in batches:
            for text in rows["text"]:
                found.update(words(text))
                if len(found) > RARE_WORDS:
                    yield repeated()
                    found.clear()
        yield repeated()

    each = texts.select("text").mapInPandas(count, "word string, count long")
    level = F.floor(8 * F.log2("count")).alias("level")
    counts = stored(each.groupBy("word").agg(F.sum("count").alias("count")).select("word", level), "words")
    room, least = COMMON_WORDS, None
    for row in sorted(counts.groupBy("level").count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row.level
    return counts.where(F.col("level") >= F.lit(least)).select("word")


def _packed(rows: pd.DataFrame) -> dict[str, bytes]:
    """Each word's ids as bytes, converted all at once."""
    if not len(rows):
        return {}
    ends = np.cumsum(rows["ids"].str.len().to_numpy()) * 4
    data = np.concatenate(rows["ids"].to_numpy()).astype("<i4").tobytes()
    return {word: data[a:b] for word, a, b in zip(rows["word"], [0, *ends.tolist()], ends.tolist())}


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few rows at a time, so that a task holds little besides its input."""
    for rows in batches:
        for start in range(0, len(rows), TEXTS_AT_ONCE):
            yield rows.slice(start, TEXTS_AT_ONCE)


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """doc_id, ids for every row of ``docs``.

    Missing and empty texts have no ids.  Repeated rows are each encoded, ids
    may be missing, and other columns are not read.
    """
    spark, pattern = docs.sparkSession, model.word
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    common = _common_words(texts, pattern).repartition(COMMON_WORDS // LATTICE_WORDS + 1, "word")
    words = stored(encode_words(common, model), "common-words")
    shared = spark.sparkContext.broadcast((model, _packed(words.toPandas())))

    # Arrow keeps a batch's ids as one block of numbers; in pandas each one would become an object on its way out.
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, known = _words(pattern), _WordIds(*shared.value)
        most = len(known) + RARE_WORDS
        for rows in _slices(batches):
            if len(known) > most:
                known = _WordIds(*shared.value)
            cut = [words(text) for text in rows["text"].to_pylist()]
            known.learn(set(chain.from_iterable(cut)))
            found = [b"".join(map(known.__getitem__, own)) for own in cut]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(ends.astype("int32"), np.frombuffer(b"".join(found), "<i4"))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], ids], ["doc_id", "ids"])

    return texts.mapInArrow(assemble, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add text, decoded from ids, to every row of ``encoded`` (doc_id, ids)."""
    shared = encoded.sparkSession.sparkContext.broadcast(model.texts)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = shared.value.__getitem__
        for rows in _slices(batches):
            raw = (b"".join(map(piece, ids.tolist())) for ids in rows["ids"].to_numpy(zero_copy_only=False))
            texts = pa.array([x.decode("utf-8", "replace").removeprefix(" ") for x in raw], pa.string())
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["ids"], texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(join, "doc_id long, ids array<int>, text string")


def encoded_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, n_pieces, ids, text_sha256 (of the text decoded from the ids) for every row of ``docs``."""
    model = read_model(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = decode(encode(docs, model), model)
    return decoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", F.sha2("text", 256).alias("text_sha256"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of a folder's documents."""
    return encoded_documents(documents(spark, folder))
