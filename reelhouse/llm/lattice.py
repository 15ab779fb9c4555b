"""Text likelihood over all subword segmentations.

A document is a sequence of words and an end. A word's probability is the sum over every way to
cut it into pieces of an existing subword vocabulary, by forward recursion in log space; words
seen in training are entries of the lattice as well. Piece probabilities come from the training
words, cut by the vocabulary's own library; bytes spell characters that no piece has.

Words are counted over the whole corpus and each distinct word is scored once. Those with a given
share of all words, so a bounded number, go to every worker; only a document's rarer words are
joined with the table of scored words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import cut_lineage

WORD_START = "▁"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


class Lattice:
    """Log10 probabilities of words, summed over their segmentations into pieces."""

    def __init__(self, model: bytes, counts: np.ndarray, smoothing: float = 0.1):
        pieces = _pieces(model)
        size = pieces.get_piece_size()
        logs = np.log(counts + smoothing) - np.log(counts.sum() + smoothing * size)
        self.byte = [float(logs[pieces.piece_to_id(f"<0x{byte:02X}>")]) for byte in range(256)]
        plain = [i for i in range(size) if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))]
        self.log = {pieces.id_to_piece(i): float(logs[i]) for i in plain}
        self.begins = {piece[:end] for piece in self.log for end in range(1, len(piece) + 1)}

    def log10(self, word: bytes) -> float:
        text = WORD_START + word.decode("utf-8", "surrogatepass")
        size = len(text)
        arriving: list[list[float]] = [[] for _ in range(size + 1)]
        total = 0.0
        for at in range(size):
            spelled = text[at]
            end = at + 1
            while spelled in self.begins:
                if (log := self.log.get(spelled)) is not None:
                    arriving[end].append(total + log)
                if end == size:
                    break
                end += 1
                spelled = text[at:end]
            arriving[at + 1].append(total + sum(self.byte[b] for b in text[at].encode("utf-8", "surrogatepass")))
            logs = arriving[at + 1]
            most = max(logs)
            total = most + math.log(sum(math.exp(log - most) for log in logs)) if len(logs) > 1 else most
        return total / math.log(10)


def _count_words(docs: DataFrame) -> DataFrame:
    """Every distinct ``word`` with its count ``seen`` in the rows that aren't held out."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter[bytes] = Counter()
            other: set[bytes] = set()
            for text, held in zip(batch["text"], batch["held_out"], strict=True):
                other.update(words_of(text)) if held else seen.update(words_of(text))
            words = [*seen, *(other - seen.keys())]
            yield pd.DataFrame({"word": words, "seen": [seen[word] for word in words]})

    return docs.select("text", "held_out").mapInPandas(count, "word binary, seen long").groupBy("word").agg(F.sum("seen").alias("seen"))


def _piece_counts(words: DataFrame, model: bytes) -> np.ndarray:
    """How often each piece occurs in the distinct training words; as long as the vocabulary.

    Each word counts once: pieces spell the words that training lacks, and those resemble the
    many rare words, not the few frequent ones.
    """
    size = _pieces(model).get_piece_size()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, total = _pieces(model), np.zeros(size)
        for batch in batches:
            ids = pieces.encode([word.decode("utf-8", "replace") for word in batch["word"]], num_threads=1)
            total += np.bincount(np.fromiter((i for found in ids for i in found), int), minlength=size)
        yield pd.DataFrame({"piece": np.flatnonzero(total), "times": total[total > 0]})

    counts = np.zeros(size)
    found = words.where("seen > 0").mapInPandas(count, "piece int, times double").groupBy("piece").agg(F.sum("times")).collect()
    for piece, times in found:
        counts[piece] = times
    return counts


def score_documents(docs: DataFrame, model: bytes, id_column: str = "doc_id", frequent: float = 1e-6) -> DataFrame:
    """Each document's ``base_score`` and ``score`` with the counts they rest on.

    ``docs`` has ``text`` and ``held_out`` beside the id; ``model`` is the content of a
    SentencePiece file with byte pieces. Words are runs without ASCII white space, A-Z in lower
    case; an end follows them and counts as a token, so an empty or null text has one. Returns
    ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, ``base_score``
    (smoothed word counts) and ``score`` (the lattice), both log10. Rows are scored one by one,
    whatever their ids; a null ``held_out`` counts as false.
    """
    docs = docs.withColumn("held_out", F.coalesce("held_out", F.lit(False))).select(F.col(id_column).alias("id"), "text", "held_out")
    words = cut_lineage(_count_words(docs))
    trained = docs.where(~F.col("held_out")).count()
    seen, distinct, once = words.agg(F.sum("seen"), F.count_if(F.col("seen") > 0), F.count_if(F.col("seen") == 1)).first()
    seen = seen or 0
    tokens, kinds = seen + trained, distinct + (trained > 0)
    base_total = tokens + 0.1 * (kinds + 1)
    end = (trained + 0.5) / (tokens + 1)
    new = min(1.0, max(once, 1) / seen) if seen else 1.0  # the chance of a word that training lacks
    counts = _piece_counts(words, model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(model, counts)
        for batch in batches:
            spelled = np.array([lattice.log10(word) for word in batch["word"]]) + math.log10(new)
            with np.errstate(divide="ignore"):
                whole = np.log10((1 - new) * batch["seen"].to_numpy() / max(seen, 1))
            log = np.logaddexp(spelled * math.log(10), whole * math.log(10)) / math.log(10) + math.log10(1 - end)
            yield batch.assign(base=np.log10((batch["seen"] + 0.1) / base_total), log=log)

    scored = cut_lineage(words.mapInPandas(score, "word binary, seen long, base double, log double"))
    top = scored.where(F.col("seen") >= max(1, frequent * seen)).toPandas()  # at most 1 / frequent words
    common = docs.sparkSession.sparkContext.broadcast(
        dict(zip(map(bytes, top["word"]), zip(top["seen"] > 0, top["base"], top["log"], strict=True), strict=True))
    )
    of_end = (trained > 0, math.log10((trained + 0.1) / base_total), math.log10(end))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, row = common.value, TaskContext.get().partitionId() << 36
        for batch in batches:
            whole, rare = [], []
            for name, text, held in batch.itertuples(index=False):
                found = words_of(text)
                total = [int(of_end[0]), of_end[1], of_end[2]]
                for word, times in Counter(found).items():
                    if (entry := known.get(word)) is None:
                        rare.append((row, word, times))
                    else:
                        total[0] += times * entry[0]
                        total[1] += times * entry[1]
                        total[2] += times * entry[2]
                # a space never occurs in words, so the row's own line matches none and goes its own way
                whole.append((row, b" %d" % row, 0, None if pd.isna(name) else name, held, len(found) + 1, *total))
                row += 1
            lines = pd.DataFrame(whole, columns=columns)
            yield lines.astype({"id": "Int64", "held_out": "boolean", "n_tokens": "Int64", "n_known": "Int64"})
            if rare:
                yield pd.DataFrame(rare, columns=columns[:3]).reindex(columns=columns)

    columns = ["row", "word", "times", "id", "held_out", "n_tokens", "n_known", "base_score", "score"]
    lines = docs.mapInPandas(
        read,
        "row long, word binary, times long, id long, held_out boolean, n_tokens long, n_known long, base_score double, score double",
    )

    def part(own: str, joined: str) -> Column:
        return F.sum(F.coalesce(own, F.col("times") * F.col(joined)))

    return (
        lines.join(scored.withColumn("known", (F.col("seen") > 0).cast("long")), "word", "left")
        .groupBy("row")
        .agg(
            F.max("id").alias(id_column),
            F.max("held_out").alias("held_out"),
            F.max("n_tokens").alias("n_tokens"),
            part("n_known", "known").alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            part("base_score", "base").alias("base_score"),
            part("score", "log").alias("score"),
        )
        .drop("row")
    )
