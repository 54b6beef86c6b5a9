"""Language identification in two steps: the language family first, then the language within it.

Texts are described by how often each short run of bytes occurs in them, over the whole text.
Linear support vector machines, one for each family against the others, pick the family; one for
each language against its relatives picks the language. They are trained on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.llm.words import chunks, text_bytes

UNDETERMINED = "und"
#: About so many labelled texts of each language are used for training.
TRAINING_TEXTS = 400
_BUCKETS = 1 << 12
_ROWS = 128
#: Counting takes some thirty times the bytes of the texts.
_CHUNK_BYTES = 1 << 19

#: Languages of each family, by ISO 639-1 code. A language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "as bn gu hi mr ne or pa sd si ur",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

# Letters keep their (small) byte, bytes beyond ASCII stay, anything else is a gap.
_CODES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 97 and b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def family_of(language: str) -> str:
    return _FAMILY.get(language.lower(), language)


def _features(texts: pa.Array) -> np.ndarray:
    """A row of unit length per text: square roots of the shares of hashed two- to four-byte runs."""
    data, offsets = text_bytes(texts)
    codes = np.concatenate([_CODES[data], np.full(3, 32, np.uint32)])
    size = len(data)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets)) * _BUCKETS
    counts = np.zeros(len(texts) * _BUCKETS)
    run = codes[:size].copy()
    for k in (1, 2, 3):
        run = run | codes[k : k + size] << np.uint32(8 * k)
        hashed = ((run * np.uint32(2654435761) + np.uint32(k)) * np.uint32(2246822519)) >> np.uint32(20)
        inside = np.ones(size, dtype=bool)
        for back in range(1, k + 1):  # runs that would reach into the next text
            inside[np.maximum(offsets[1:] - back, 0)] = False
        counts += np.bincount((owner + hashed)[inside], minlength=len(counts))
    rows = np.sqrt(counts.reshape(len(texts), _BUCKETS), dtype=np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, _ROWS):
        yield batch.slice(at, _ROWS)


def _separate(rows: np.ndarray, labels: np.ndarray, classes: list[str]) -> np.ndarray:
    """Weights of one linear support vector machine per class against the rest (dual coordinate descent)."""
    weights = np.zeros((len(classes), rows.shape[1] + 1))
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    norms, order = (rows**2).sum(axis=1), np.random.default_rng(0)
    for c, name in enumerate(classes):
        sign, alpha, w = np.where(labels == name, 1.0, -1.0), np.zeros(len(rows)), weights[c]
        for _ in range(12):
            for i in order.permutation(len(rows)):
                step = np.clip(alpha[i] + (1 - sign[i] * (rows[i] @ w)) / norms[i], 0, 10) - alpha[i]
                if step:
                    alpha[i] += step
                    w += step * sign[i] * rows[i]
    return weights


@dataclass
class LanguageModel:
    """Classes and weights of the family machines, and of each family's language machines."""

    families: list[str]
    family_weights: np.ndarray
    languages: dict[str, list[str]]
    language_weights: dict[str, np.ndarray]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        rows = _features(texts)
        family, score = _decide(rows, self.family_weights)
        names = np.empty(len(rows), dtype=object)
        for f, name in enumerate(self.families):
            own = np.flatnonzero(family == f)
            if len(own):
                best, sure = _decide(rows[own], self.language_weights[name])
                names[own] = np.array(self.languages[name], dtype=object)[best]
                score[own] *= sure
        return names.tolist(), score


def _decide(rows: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best class of each row, and a score from 0 to 1 that grows with its lead over the next one."""
    margins = rows @ weights[:, :-1].T + weights[:, -1]
    if margins.shape[1] == 1:
        return np.zeros(len(rows), dtype=int), np.ones(len(rows))
    ranked = np.sort(margins, axis=1)
    return margins.argmax(axis=1), 1 / (1 + np.exp(-4 * (ranked[:, -1] - ranked[:, -2])))


def fit_language_model(labelled: DataFrame, per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from ``labelled`` (text, lang). Null texts and languages teach nothing.

    About ``per_language`` texts of each language are drawn by hash; a language with fewer gives
    all. Without any labelled text the model knows no language and predicts none.
    """
    labelled = labelled.where("text is not null and lang is not null and text rlike '\\\\p{L}'").withColumn("row", F.xxhash64("text", "lang", *[c for c in labelled.columns if c not in ("text", "lang")]))
    counts = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}  # a row per language
    if not counts:
        return LanguageModel([], np.zeros((0, _BUCKETS + 1)), {}, {})
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])[F.col("lang")]
    drawn = labelled.where(F.pmod("row", F.lit(1 << 30)) < share * (1 << 30))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in chunks(batches, most=_CHUNK_BYTES):
            for batch in _rows(whole):
                rows = _features(batch.column("text")).astype("<f4")
                yield pa.record_batch([batch.column("lang"), batch.column("row"), pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "row", "features"])

    sample = drawn.select("text", "lang", "row").mapInArrow(describe, "lang string, row long, features binary")
    sample = sample.orderBy("row").limit(2 * per_language * len(counts)).toPandas()
    rows = np.stack([np.frombuffer(x, "<f4") for x in sample.features])
    langs = sample.lang.to_numpy(dtype=object)
    kin = np.array([family_of(x) for x in langs], dtype=object)
    families = sorted(set(kin))
    languages = {f: sorted(set(langs[kin == f])) for f in families}
    within = {f: _separate(rows[kin == f], langs[kin == f], languages[f]) for f in families}
    return LanguageModel(families, _separate(rows, kin, families), languages, within)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the whole text alone.

    Texts that are null or have no letter get ``und`` and score 0, as does every text if the model
    knows no language. Existing columns of these names are replaced; all others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    out = docs.drop("lang_pred", "score").withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)})

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in chunks(batches, most=_CHUNK_BYTES):
            for batch in _rows(whole):
                texts = batch.column("text")
                lettered = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()])
                if shared.value.families:
                    names, scores = shared.value.predict(texts)
                else:
                    names, scores, lettered = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
                names = [name if ok else UNDETERMINED for name, ok in zip(names, lettered)]
                columns = {c: batch.column(c) for c in batch.schema.names}
                columns["lang_pred"] = pa.array(names, batch.schema.field("lang_pred").type)
                columns["score"] = pa.array(np.where(lettered, scores, 0.0))
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return out.mapInArrow(label, out.schema)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose text is in a language the model knows, with their columns as they were."""
    return identify_language(docs, model).where(F.col("lang_pred") != UNDETERMINED).select(docs.columns)
