"""Language identification with language-bitmask n-gram filters.

Bit-sliced Bloom filters share their hash positions, so one lookup returns a
bitmask of all languages whose filter may hold an n-gram. A text's language is
the one with the most n-grams after each filter's share of false positives has
been taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.llm.batches import add_columns, tidy
from branchlens.llm.textarrays import LOWER, pieces, mix

GRAM = 5  # bytes
PROBES = 2
UNKNOWN = "und"
# Every byte of text takes dozens of bytes while its n-gram is looked up.
LOOKED_UP_BYTES = 1 << 20


def grams(data: np.ndarray) -> np.ndarray:
    """Hash of the n-gram that starts at each byte, without regard to A-Z case."""
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[: len(data)] = LOWER[data]
    eights = np.ndarray((len(data),), dtype="<u8", buffer=padded, strides=(1,))
    return mix(eights << np.uint64(64 - 8 * GRAM))


def gram_bounds(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end n-gram of each text; short texts have one, empty none."""
    ends = np.maximum(offsets[1:] - GRAM + 1, np.minimum(offsets[:-1] + 1, offsets[1:]))
    return offsets[:-1], ends


@dataclass
class LanguageFilters:
    languages: list[str]
    masks: np.ndarray  # one row of slots per 64 languages
    false_positives: np.ndarray  # by language

    def slots(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        bits = np.uint64(self.masks.shape[1].bit_length() - 1)
        for k in range(PROBES):
            yield ((hashes >> np.uint64(24 * k)) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(n-grams, n-grams per language less false positives) of each text."""
        first, end = gram_bounds(offsets)
        slots = list(self.slots(grams(data)))
        out = []
        for i in range(len(self.languages)):
            if i % 64 == 0:
                mask = self.masks[i // 64][slots[0]] & self.masks[i // 64][slots[1]]
            held = np.concatenate(([0], np.cumsum((mask >> mask.dtype.type(i % 64)) & mask.dtype.type(1), dtype=np.int64)))
            wrong = self.false_positives[i]
            out.append(np.maximum(held[end] - held[first] - wrong * (end - first), 0) / (1 - wrong))
        return end - first, np.array(out).reshape(len(self.languages), len(first))


def build_filters(kept: dict[str, np.ndarray]) -> LanguageFilters:
    """Filters over each language's n-gram hashes, sized for about 1% false positives."""
    languages = sorted(kept)
    most = max((len(g) for g in kept.values()), default=1)
    slots = 1 << int(np.ceil(np.log2(max(most, 1) * PROBES * 10)))
    kind = np.uint8 if len(languages) <= 8 else np.uint64
    filters = LanguageFilters(languages, np.zeros((-(-max(len(languages), 1) // 64), slots), dtype=kind), np.zeros(len(languages)))
    for i, language in enumerate(languages):
        for at in filters.slots(kept[language]):
            filters.masks[i // 64][at] |= kind(1 << (i % 64))
        full = ((filters.masks[i // 64] >> kind(i % 64)) & kind(1)).mean()
        filters.false_positives[i] = full**PROBES
    return filters


def learn_filters(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", limit: int = 20_000, share: float = 0.02) -> LanguageFilters:
    """Fit filters for every labelled language on all its different texts, or on
    a hash-chosen sample of about ``limit`` where it has more.

    A filter holds the n-grams that occur in at least ``share`` of its
    language's sampled texts, so passages in another language leave no trace.
    Copies of a text count once.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang is not null and text is not null")
    key = F.xxhash64("text")
    totals = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct(key).alias("n")).collect()}
    if not totals:
        return build_filters({})
    by_language = lambda values: F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("lang")]
    rows = rows.filter(key / 2.0**64 + 0.5 <= by_language({lang: limit / n for lang, n in totals.items()}))

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for begin, end, data, offsets in pieces(batch["text"]):
                hashes = grams(data)
                first, stop = gram_bounds(offsets)
                for lang in set(langs[begin:end]):
                    mine = np.flatnonzero(langs[begin:end] == lang)
                    each = [np.unique(hashes[a:b]) for a, b in zip(first[mine], stop[mine])]
                    gram, n = np.unique(np.concatenate(each), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(gram), "gram": gram.view(np.int64), "n": n})

    texts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count_distinct(key).alias("n")).collect()}
    found = rows.distinct().mapInArrow(tidy(count_texts), "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    least = by_language({lang: max(1.0, share * n) for lang, n in texts.items()})
    kept = found.filter(F.col("n") >= least).select("lang", "gram").toArrow().to_pandas()
    by_lang = {lang: g["gram"].to_numpy().view(np.uint64) for lang, g in kept.groupby("lang")} if len(kept) else {}
    return build_filters({lang: by_lang.get(lang, np.zeros(0, np.uint64)) for lang in texts})


def has_letters(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score (the language's share of all languages'
    n-grams, 0 to 1).

    ``und`` with score 0 stands for a null text or one without a letter, or
    when no language is known. A text with letters but no known n-gram gets the
    alphabetically first language with score 0; ties go the same way.
    """
    sent = docs.sparkSession.sparkContext.broadcast(filters)

    def decide(batch: pa.RecordBatch) -> list:
        names, scores = [], []
        for _, _, data, offsets in pieces(batch[text_col], LOOKED_UP_BYTES):
            _, counts = sent.value.counts(data, offsets)
            if len(counts):
                names += [sent.value.languages[i] for i in counts.argmax(axis=0)]
                scores.append(counts.max(axis=0) / np.maximum(counts.sum(axis=0), 1e-9))
            else:
                names += [UNKNOWN] * (len(offsets) - 1)
                scores.append(np.zeros(len(offsets) - 1))
        return [pa.array(names, pa.string()), np.concatenate(scores) if scores else np.zeros(0)]

    found = add_columns(docs, decide, "lang_pred string, score double")
    readable = has_letters(text_col)
    return found.withColumns({
        "lang_pred": F.when(readable, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(readable, F.col("score")).otherwise(0.0),
    })
