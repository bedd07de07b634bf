"""Train a classifier on PII candidates, then detect and redact PII in a single pass without a shuffle."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from ledgerloom.llm.pii.boosting import BoostedTrees, Calibration
from ledgerloom.llm.pii.candidates import (
    PII_KINDS,
    SPAN_FIELDS,
    Span,
    generate_candidates,
)
from ledgerloom.llm.pii.features import features
from ledgerloom.llm.support.frames import Carried
from ledgerloom.llm.support.words import (
    apply_text_edits,
    map_texts,
    sanitize_text,
    limit_batch_bytes,
    to_list,
)

DETECTIONS_SCHEMA = "array<struct<kind: string, start: long, end: long, by_rule: boolean, probability: double>>"
DETECTIONS_TYPE = pa.list_(
    pa.struct(SPAN_FIELDS | {"by_rule": pa.bool_(), "probability": pa.float64()})
)
THRESHOLDS = np.linspace(0.05, 0.95, 19)
CANDIDATE_BATCH_SIZE = 10_000
TRAINING_TASKS = 8


@dataclass(frozen=True)
class TrainingPolicy:
    """Configuration for training the PII detector.

    Training uses at most `max_examples` labelled texts and `max_candidates` of their candidates. About a third of
    the texts are held out for calibration. A false negative costs `miss_cost` times as much as a false positive.
    """

    max_examples: int = 3000
    max_candidates: int = 50_000
    trees: int = 80
    depth: int = 5
    miss_cost: float = 3.0


@dataclass(frozen=True)
class Detector:
    """A gradient-boosted PII classifier with probability calibration and a redaction threshold per PII kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, policy: TrainingPolicy = TrainingPolicy()
    ) -> "Detector":
        """Train on rows with a `text` and all its ground-truth `spans`, as structs of `kind`, `start` and `end`."""
        hashed_df = labelled_df.select(
            sanitize_text("text"), "spans", xxhash64("text").alias("draw")
        )
        sample_df = (
            hashed_df.orderBy("draw")
            .limit(policy.max_examples)
            .repartition(TRAINING_TASKS, "draw")
        )
        candidates_df = sample_df.mapInArrow(
            _label_candidates,
            "draw long, kind string, label boolean, row array<double>",
        )
        table = (
            candidates_df.orderBy("draw", "row").limit(policy.max_candidates).toArrow()
        )
        kinds = table["kind"].to_numpy()
        labels = table["label"].to_numpy()
        held_out = table["draw"].to_numpy() % 3 == 0
        if len(set(zip(labels, held_out))) < 4:
            raise ValueError(
                "too few examples: both true and false candidates are needed to learn and to calibrate"
            )
        feature_matrix = (
            table["row"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        )
        trees = BoostedTrees.fit(
            feature_matrix[~held_out], labels[~held_out], policy.trees, policy.depth
        )
        margins = trees.margins(feature_matrix)
        calibration = Calibration.fit(margins[held_out], labels[held_out])
        probs = calibration.probabilities(margins)
        kind_masks = {kind: held_out & (kinds == kind) for kind in PII_KINDS}
        thresholds = {
            kind: _find_min_cost_threshold(probs[mask], labels[mask], policy)
            for kind, mask in kind_masks.items()
        }
        return cls(trees, calibration, thresholds)

    def detect(self, texts: pa.Array) -> pa.Array:
        """Return the PII spans in each text, sorted by start offset and then by `PII_KINDS` order."""
        strings = to_list(texts)
        rule_matches = defaultdict(list)
        accepted = defaultdict(list)

        def iter_candidates() -> Iterator[tuple[int, int, Span]]:
            for text_idx, line_matches, line_candidates in generate_candidates(texts):
                rule_matches[text_idx] += line_matches
                yield from (
                    (text_idx, pattern_idx, span)
                    for pattern_idx, span in line_candidates
                )

        candidates = iter_candidates()
        while batch := list(islice(candidates, CANDIDATE_BATCH_SIZE)):
            feature_matrix = np.array(
                [
                    features(strings[text_idx], pattern_idx, span)
                    for text_idx, pattern_idx, span in batch
                ],
                float,
            )
            for (text_idx, _, span), prob in zip(
                batch,
                self.calibration.probabilities(self.trees.margins(feature_matrix)),
            ):
                if prob >= self.thresholds[span.kind]:
                    accepted[text_idx].append((span, prob))
        return pa.array(
            [_select_spans(rule_matches[i], accepted[i]) for i in range(len(strings))],
            DETECTIONS_TYPE,
        )


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add a `pii` column of detected spans, each with `kind`, `start`, `end`, `by_rule` and `probability`.

    Offsets are in code points, with `end` exclusive. Rule matches are always kept with probability 1, even when
    different kinds overlap. Overlaps between accepted candidates are resolved by longest span, then highest
    probability, then earliest start. Null or empty text has no spans. Detection depends only on each row's text,
    so ids and duplicate rows have no effect. Other columns pass through unchanged. Empty input produces empty output.
    """
    carried = Carried.of(docs, "text")
    return carried.restore(
        carried.rows.withColumn(
            "pii", map_texts(partial(map, detector.detect), DETECTIONS_SCHEMA)
        ),
        "pii",
    )


def redact_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Run `detect_pii` and replace each span with a placeholder such as `[EMAIL]`. Null text stays null."""
    return detect_pii(docs, detector).withColumn(
        "text", apply_text_edits(_redact, "pii")
    )


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches):
        texts, text_hashes = to_list(batch["text"]), batch["draw"].to_pylist()
        true_spans = [
            {Span(*map(span.get, Span._fields)) for span in spans or ()}
            for spans in batch["spans"].to_pylist()
        ]
        candidates = [
            (
                text_hashes[i],
                span.kind,
                span in true_spans[i],
                list(map(float, features(texts[i], pattern_idx, span))),
            )
            for i, _, line_candidates in generate_candidates(batch["text"])
            for pattern_idx, span in line_candidates
        ]
        if candidates:
            yield pa.record_batch(
                list(map(pa.array, zip(*candidates))),
                names=["draw", "kind", "label", "row"],
            )


def _find_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, policy: TrainingPolicy
) -> float:
    """Return the threshold with the lowest misclassification cost, breaking ties with the lower median."""
    redacted = probs >= THRESHOLDS[:, None]
    costs = policy.miss_cost * (~redacted & labels).sum(axis=1) + (
        redacted & ~labels
    ).sum(axis=1)
    return float(np.quantile(THRESHOLDS[costs == costs.min()], 0.5, method="lower"))


def _select_spans(
    rule_matches: list[Span], accepted: list[tuple[Span, float]]
) -> list[tuple]:
    detections = [(*span, True, 1.0) for span in rule_matches]
    covered = bytearray(max((span.end for span, _ in accepted), default=0))
    for span, prob in sorted(
        accepted,
        key=lambda pair: (pair[0].start - pair[0].end, -pair[1], pair[0].start),
    ):
        if covered.find(1, span.start, span.end) < 0:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            detections.append((*span, False, prob))
    return sorted(
        detections, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2])
    )


def _redact(text: str, spans: list[dict]) -> str:
    """Replace spans with placeholders. Overlapping spans are merged and use the first span's placeholder."""
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
