"""Credential detection in documents, with a random forest to filter out false positives.

Regular expressions extract candidate secrets. Most are false positives: checksums, ids, long names, placeholders.
The classifier is trained on manually labelled findings. Its features include a candidate's length, character
transitions and dictionary word coverage, the document path, and the surrounding words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.llm.arrays import chunks
from candlewick.llm.corpus import stored
from candlewick.llm.words import build_byte_classes, split_words
from candlewick.sources.folders import checkpoint
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_SECRET_KEYWORD_REGEX = r"(?i:key|secret|token|passw(?:or)?d|pwd|credentials?)"
# One named group per secret format. The group name becomes the candidate's ``kind``, and its match the ``value``.
_CANDIDATE_PATTERN = re.compile(
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*(?P<private_key>[A-Za-z0-9+/=]+(?:[\r\n]+[A-Za-z0-9+/=]+)*)"
    r"|://[^\s:/@]{1,64}:(?P<url_password>[^\s/@]{4,})@"
    rf"|{_SECRET_KEYWORD_REGEX}"
    r"[\"']?[ \t]{0,8}[:=][ \t]{0,8}[\"']?(?P<assignment>[^\s\"',;]{6,})"
    r"|(?P<opaque>[A-Za-z0-9+/_-]{20,}(?:\.[A-Za-z0-9_-]{16,})*)",
    re.ASCII,
)
_SECRET_NAME_PATTERN = re.compile(f"{_SECRET_KEYWORD_REGEX}$")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LETTER_BYTE_CLASSES = build_byte_classes(rb"[a-z\x80-\xFF]")
_CANDIDATE_SCHEMA = "doc_id long, path string, kind string, start long, value string, before string, after string"
_FEATURE_SCHEMA = "measures array<double>, words array<string>"
_CHUNK_BYTES = 4 << 20
_CONTEXT_CHARS = 60
_SHORTEST_WORD, _LONGEST_WORD = 3, 24
_TRAINING_PARTITIONS = 8


class SecretFilter(NamedTuple):
    """A fitted random forest and its feature dictionary. If ``forest`` is None, every candidate scores ``prior``."""

    forest: PipelineModel | None
    dictionary: frozenset[str]
    prior: float


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Extract candidate secrets from the full ``text`` of ``docs``. ``path`` names the document path column.

    Returns ``doc_id``, ``path``, ``kind``, ``start`` (a zero-based character offset), ``value`` and the context
    ``before`` and ``after`` it. Candidates do not overlap. Null text yields no candidates, a null path is treated
    as empty, null ids pass through, and duplicate rows produce duplicate candidates.
    """
    return _select_scan_columns(docs, path).mapInArrow(_scan_batches, _CANDIDATE_SCHEMA)


def build_word_dictionary(docs: DataFrame, size: int = 20_000) -> frozenset[str]:
    """Return the ``size`` most frequent words in ``docs``, ASCII-lowercased. Ties are broken lexicographically."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _CHUNK_BYTES):
            counts = (
                split_words(pc.ascii_lower(chunk["text"]), _LETTER_BYTE_CLASSES)
                .strings()
                .value_counts()
            )
            yield pa.record_batch(counts.flatten(), ["word", "n"])

    counts = docs.selectExpr("make_valid_utf8(string(text)) AS text").mapInArrow(
        count_words, "word binary, n long"
    )
    words = counts.selectExpr("string(word) AS word", "n")
    words = words.filter(F.length("word").between(_SHORTEST_WORD, _LONGEST_WORD))
    top_words = (
        words.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "word")
        .limit(size)
    )
    return frozenset(word for (word,) in stored(top_words.select("word")).collect())


def train_secret_filter(
    findings: DataFrame,
    dictionary: frozenset[str],
    trees: int = 40,
    depth: int = 12,
    n_words: int = 200,
    seed: int = 0,
) -> SecretFilter:
    """Train the random forest on all ``findings``: rows in the ``find_candidates`` schema plus a boolean ``is_secret``.

    The ``n_words`` most frequent path and context words become features. Unlabelled findings are ignored, and null
    strings are treated as empty. If only one class is present, the model always predicts it; if there are no
    labels, it classifies every candidate as a secret.
    """
    labelled = findings.filter("is_secret IS NOT NULL").selectExpr(
        "path", "value", "before", "after", "double(boolean(is_secret)) AS label"
    )
    # Bootstrap sampling depends on partitioning and row order, so make both deterministic.
    partitioned = labelled.repartition(
        _TRAINING_PARTITIONS, *labelled.columns
    ).sortWithinPartitions(*labelled.columns)
    examples = checkpoint(
        _vectorize_features(_extract_features(partitioned, dictionary)).select(
            "measures", "words", "candidate.label"
        )
    )
    prior = examples.agg(F.coalesce(F.avg("label"), F.lit(1.0))).first()[0]
    if prior in (0, 1):
        return SecretFilter(None, dictionary, prior)
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="onethird",
        maxMemoryInMB=64,
        seed=seed,
    )
    counts = examples.select(F.explode("words").alias("word")).groupBy("word").count()
    vocabulary = [
        word for word, _ in counts.orderBy(F.desc("count"), "word").take(n_words)
    ]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="words", outputCol="present", binary=True
    )
    assembler = VectorAssembler(inputCols=["measures", "present"], outputCol="features")
    # Copying drops the training summary, whose session cannot be serialized to tasks once it has observed a query.
    return SecretFilter(
        Pipeline(stages=[vectorizer, assembler, forest]).fit(examples).copy(),
        dictionary,
        prior,
    )


def classify_candidates(
    candidates: DataFrame, model: SecretFilter, threshold: float = 0.5
) -> DataFrame:
    """Add the model's ``score`` (0 to 1) and ``is_secret``, which is true when the score is at least ``threshold``.

    Existing columns with those names are overwritten. All other columns pass through.
    """
    return _classify_features(
        _extract_features(candidates, model.dictionary), model, threshold
    )


def scan_secrets(
    docs: DataFrame, model: SecretFilter, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Find and classify the candidates in ``docs``. The report omits values and context, so it is safe to share.

    Returns ``doc_id``, ``kind``, ``start``, ``length``, ``score`` and ``is_secret``. See ``find_candidates``.
    """
    dictionary_bc = docs.sparkSession.sparkContext.broadcast(model.dictionary)

    # Find candidates and extract features in a single pass, so that each task needs one Python worker instead of two.
    def scan_and_featurize(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_batch_features(candidates.to_struct_array(), dictionary_bc.value)
            for candidates in _scan_batches(texts)
        )

    features = _select_scan_columns(docs, path).mapInArrow(
        scan_and_featurize, f"{_FEATURE_SCHEMA}, candidate struct<{_CANDIDATE_SCHEMA}>"
    )
    classified = _classify_features(features, model, threshold)
    return classified.selectExpr(
        "doc_id",
        "kind",
        "start",
        "bigint(length(value)) AS length",
        "score",
        "is_secret",
    )


def redact_secrets(
    docs: DataFrame, report: DataFrame, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in a ``scan_secrets`` report with ``mask``. Each ``doc_id`` must identify a single text."""
    spans = F.sort_array(F.collect_set(F.struct("start", "length")), asc=False).alias(
        "places"
    )
    secrets_by_doc = (
        report.filter("is_secret").groupBy(F.col("doc_id").alias("found_in")).agg(spans)
    )
    masked = F.aggregate(
        secrets_by_doc["places"],
        docs["text"],
        lambda text, span: F.overlay(
            text, F.lit(mask), span["start"] + 1, span["length"]
        ),
    )
    joined = docs.join(
        secrets_by_doc, docs["doc_id"] == secrets_by_doc["found_in"], "left"
    )
    return joined.withColumn("text", F.coalesce(masked, docs["text"])).drop(
        secrets_by_doc["found_in"], secrets_by_doc["places"]
    )


def _select_scan_columns(docs: DataFrame, path: str) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    )


def _scan_batches(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(texts, _CHUNK_BYTES):
        # Prefilter with Arrow's regex engine, which is much faster than Python's but only reports whether a text matches.
        chunk = chunk.filter(
            pc.match_substring_regex(chunk["text"], _CANDIDATE_PATTERN.pattern)
        )
        matches = [
            (row, *match)
            for row, text in enumerate(chunk["text"].to_pylist())
            for match in _iter_candidate_matches(text)
        ]
        if matches:
            rows, *fields = map(pa.array, zip(*matches, strict=True))
            column_names = [
                "doc_id",
                "path",
                "kind",
                "start",
                "value",
                "before",
                "after",
            ]
            yield pa.record_batch(
                [chunk["doc_id"].take(rows), chunk["path"].take(rows), *fields],
                column_names,
            )


def _iter_candidate_matches(text: str) -> Iterator[tuple[str, int, str, str, str]]:
    position = 0
    while match := _CANDIDATE_PATTERN.search(text, position):
        # A long name such as SERVICE_ACCOUNT_PASSWORD matches as ``opaque``; rematch so its assigned value is not missed.
        if match.lastgroup == "opaque" and (
            keyword_match := _SECRET_NAME_PATTERN.search(
                text, match.end() - 12, match.end()
            )
        ):
            match = _CANDIDATE_PATTERN.match(text, keyword_match.start()) or match
        (start, stop), position = match.span(match.lastgroup), match.end()
        before = text[max(start - _CONTEXT_CHARS, 0) : start]
        after = text[stop : stop + _CONTEXT_CHARS]
        yield match.lastgroup, start, text[start:stop], before, after


def _extract_features(candidates: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    dictionary_bc = candidates.sparkSession.sparkContext.broadcast(dictionary)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_batch_features(batch["candidate"], dictionary_bc.value)
            for batch in batches
        )

    packed = candidates.select(F.struct("*").alias("candidate"))
    return packed.mapInArrow(
        featurize, StructType.fromDDL(_FEATURE_SCHEMA).add(packed.schema["candidate"])
    )


def _extract_batch_features(
    candidates: pa.StructArray, dictionary: frozenset[str]
) -> pa.RecordBatch:
    """Return the numeric features (``measures``), the path and context ``words``, and the original ``candidate``."""
    field_names = ("value", "path", "before", "after")
    values, *context_columns = (
        candidates.field(name).fill_null("").to_pylist() for name in field_names
    )
    numeric_features = pa.array(
        [_numeric_features(value, dictionary) for value in values],
        pa.list_(pa.float64()),
    )
    words = pa.array(map(_context_words, *context_columns), pa.list_(pa.string()))
    return pa.record_batch(
        {"measures": numeric_features, "words": words, "candidate": candidates}
    )


def _vectorize_features(features: DataFrame) -> DataFrame:
    size_hint = VectorSizeHint(
        inputCol="measures",
        size=len(_numeric_features("", frozenset())),
        handleInvalid="optimistic",
    )
    return size_hint.transform(
        features.withColumn("measures", array_to_vector("measures"))
    )


def _classify_features(
    features: DataFrame, model: SecretFilter, threshold: float
) -> DataFrame:
    if model.forest is None:
        predictions, score = features, F.lit(model.prior)
    else:
        predictions = model.forest.transform(_vectorize_features(features))
        score = vector_to_array("probability")[1]
    scored = predictions.select(
        F.col("candidate").withField("score", score).alias("scored")
    ).select("scored.*")
    return scored.withColumn("is_secret", F.col("score") >= threshold)


def _numeric_features(value: str, dictionary: frozenset[str]) -> list[float]:
    """Compute length, entropy, dictionary coverage, and the relative frequencies of character classes and transitions."""
    size = max(len(value), 1)
    char_classes = [
        (
            "a"
            if char.islower()
            else "A" if char.isupper() else "0" if char.isdigit() else "_"
        )
        for char in value
    ]
    transitions = Counter(pairwise(char_classes))
    codepoint_deltas = Counter(ord(b) - ord(a) for a, b in pairwise(value))
    entropy = -sum(
        count / size * math.log2(count / size) for count in Counter(value).values()
    )
    counts = [
        _count_dictionary_chars(value.lower(), dictionary),
        *map(char_classes.count, "aA0_"),
        *(transitions[first, second] for first in "aA0_" for second in "aA0_"),
        sum(count for (first, second), count in transitions.items() if first != second),
        codepoint_deltas[0],
        codepoint_deltas[1],
    ]
    return [len(value), entropy, *(count / size for count in counts)]


def _count_dictionary_chars(value: str, dictionary: frozenset[str]) -> int:
    n_covered = covered_end = 0
    for start in range(len(value)):
        stops = range(
            min(start + _LONGEST_WORD, len(value)),
            max(start + _SHORTEST_WORD - 1, covered_end),
            -1,
        )
        if stop := next(
            (stop for stop in stops if value[start:stop] in dictionary), None
        ):
            n_covered = n_covered + stop - max(start, covered_end)
            covered_end = stop
    return n_covered


def _context_words(path: str, before: str, after: str) -> list[str]:
    words_by_source = {
        "path": _NAME_PART_PATTERN.findall(path),
        "before": _NAME_PART_PATTERN.findall(before)[-3:],
        "after": _NAME_PART_PATTERN.findall(after)[:2],
        "sign": [before.rstrip(" \t\"'")[-1:] in ("=", ":")],
    }
    return [
        f"{source}:{word}".lower()
        for source, words in words_by_source.items()
        for word in words
    ]
