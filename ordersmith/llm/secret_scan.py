"""Secrets in texts: known forms, and strings that look random.

Three patterns find credentials of known form. Two character-level Markov
models, one of random strings and one of ordinary identifiers, are trained
from labelled samples; a long token whose letters follow each other far more
likely at random than as an identifier is reported as well.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# What may be a secret of unknown form, or else an identifier or a long word.
# Accented letters belong to the word beside them; other scripts may touch a token.
_BESIDE = r"[A-Za-z0-9+/_=\-À-ÖØ-öø-ɏ]"
_TOKEN = re.compile(rf"(?<!{_BESIDE})[A-Za-z0-9+/_=-]{{20,}}(?!{_BESIDE})")

# Labelled samples: documents that are looked through for them, values of
# each label that are used, and random strings that are drawn besides.
SAMPLE_DOCUMENTS, SAMPLES, DRAWN = 2_000, 20_000, 2_000
# Mean log-likelihood ratio for each character from which a token counts as
# random: from here on it is likelier a random string than an identifier.
LEAST_RATIO = 0.0
_SIGNS = string.ascii_letters + string.digits + "+/_=-"
_CODES = np.full(128, len(_SIGNS), np.uint8)
_CODES[[ord(c) for c in _SIGNS]] = range(len(_SIGNS))


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans of the known forms as (start, kind, end), kind by its place in
    KINDS, in code points with the end exclusive."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def unclaimed_tokens(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Long tokens that none of ``spans``, sorted by start, touches."""
    free, place, covered = [], 0, 0
    for m in _TOKEN.finditer(text):
        while place < len(spans) and spans[place][0] < m.end():
            covered = max(covered, spans[place][2])
            place += 1
        if covered <= m.start():
            free.append((m.start(), m.end()))
    return free


def _transitions(samples: list[str]) -> np.ndarray:
    """Log-probability of each character after each other one, smoothed."""
    counts = np.full((len(_SIGNS) + 1,) * 2, 0.5)
    for sample in samples:
        codes = _CODES[np.frombuffer(sample.encode("ascii", "replace"), np.uint8) & 127]
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def train(samples: list[tuple[str, bool]], seed: int = 5) -> np.ndarray:
    """Log-likelihood ratios of character pairs, random strings against
    ordinary identifiers, from samples labelled True for random. Forms that
    the samples lack are added: strings drawn evenly from common alphabets to
    the random ones; rulers, counts, and words joined as in paths to the others."""
    draw = random.Random(seed)
    alphabets = (string.hexdigits[:16], string.hexdigits[:10] + "ABCDEF", string.ascii_letters + string.digits,
                 string.ascii_letters + string.digits + "+/")
    drawn = ["".join(draw.choices(draw.choice(alphabets), k=32)) for _ in range(DRAWN)]
    words = [s for s, is_random in samples if not is_random]
    joined = [draw.choice("/_=-+").join(draw.choices(words, k=5)) for _ in range(DRAWN)] if words else []
    plain = [sign * 100 for sign in _SIGNS] + [string.digits * 10]
    return _transitions([s for s, is_random in samples if is_random] + drawn) - _transitions(words + joined + plain)


def ratio(token: str, ratios: np.ndarray) -> float:
    """Mean log-likelihood ratio of the token's character pairs."""
    codes = _CODES[np.frombuffer(token.encode(), np.uint8)]
    return float(ratios[codes[:-1], codes[1:]].mean())


def secrets_in(text: str, ratios: np.ndarray) -> list[tuple[int, int, int]]:
    """All spans of a text: the known forms, and random tokens beside them."""
    spans = known_secrets(text)
    return sorted(spans + [(start, 3, end) for start, end in unclaimed_tokens(text, spans)
                           if ratio(text[start:end], ratios) >= LEAST_RATIO])


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text in batch.column(0).to_pylist():
            spans = known_secrets(text)
            found += [(text[start:end], True) for start, kind, end in spans if kind]
            # Long tokens without a known form may be either and teach nothing.
            found += [(word, False) for word in re.findall(r"[A-Za-z_]{4,}", _TOKEN.sub(" ", text))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([s for s, _ in found], pa.string()), pa.array([r for _, r in found], pa.bool_())],
            ["sample", "is_random"])


def labelled_samples(docs: DataFrame) -> list[tuple[str, bool]]:
    """Samples from up to SAMPLE_DOCUMENTS texts: values of known form are
    labelled random, other words ordinary. At most SAMPLES distinct ones of
    each label, taken by their hash. Documents are chosen by the hash of their
    id, so that only ids are compared; those without an id give no samples."""
    chosen = docs.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    texts = docs.where("text is not null").join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
    found = texts.mapInArrow(_samples, "sample string, is_random boolean").distinct()
    return [
        (row[0], label) for label in (True, False)
        for row in found.where(F.col("is_random") == label).orderBy(F.xxhash64("sample")).limit(SAMPLES).collect()]


def _scanned(batches: Iterator[pa.RecordBatch], ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        rows = []
        for text in batch.column(1):
            spans = secrets_in(text.as_py() or "", ratios)
            rows.append([{"kind": KINDS[k], "start": start, "end": end} for start, k, end in spans])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(kind))], ["doc_id", "spans"])


def find_secrets(docs: DataFrame, samples: list[tuple[str, bool]] | None = None) -> DataFrame:
    """Scan the whole text of each row of ``docs`` (doc_id: long, text).

    Returns doc_id and spans, an array of (kind, start, end) by start and then
    by the order of KINDS, in code points with the end exclusive. Known forms
    are always reported; ``random`` spans never touch them. Null and empty
    texts have no spans. Repeated rows repeat; other columns are ignored. The
    models are trained from ``samples``, by default from those in ``docs``.
    """
    ratios = train(labelled_samples(docs) if samples is None else samples)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _scanned(batches, ratios),
        "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def redact(docs: DataFrame, mark: str = "[secret]", samples: list[tuple[str, bool]] | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``, and n_chars
    (where there is one) counted anew for the changed texts. All rows and
    other columns stay as they are."""
    ratios = train(labelled_samples(docs) if samples is None else samples)

    @F.pandas_udf("string")
    def without_secrets(texts):
        def clean(text):
            if text is None:
                return None
            parts, at = [], 0
            for start, _, end in secrets_in(text, ratios):
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            return "".join([*parts, text[at:]])

        return texts.map(clean)

    name = "cleaned"
    while name in docs.columns:
        name += "_"
    cleaned = docs.withColumn(name, without_secrets("text"))
    columns = {"text": F.col(name)}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col(name) == F.col("text"), F.col("n_chars")).otherwise(
            F.length(name).cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*[columns.get(c, F.col(c)).alias(c) for c in docs.columns])
