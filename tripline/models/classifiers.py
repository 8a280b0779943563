"""Classifiers for malicious process starts and logins, trained on analyst verdicts.

Each event is represented as a set of ``tokens``, hashed into features for logistic regression. With
no vocabulary, unseen and missing values need no special handling and the model has a fixed size.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    concat,
    concat_ws,
    ifnull,
    isnotnull,
    length,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
)

from tripline.config import DEFAULT_CUTOFF, DEFAULT_POLICY, Policy
from tripline.detections import is_disallowed
from tripline.functions.text import folder_name, is_private_address, program_name
from tripline.functions.times import MICROSECOND, MINUTE
from tripline.operators.joins import lookup_table
from tripline.operators.nearby import summarize_nearby
from tripline.plans.archive import get_event_labels
from tripline.sources.folders import (
    Folder,
    Publisher,
    latest_version,
    materialize,
    next_version,
    work_folder,
)
from tripline.sources.tables import deduplicate_events, literal_table, read_tables

_LOG = logging.getLogger(__name__)

_N_FEATURES = 2**14
_ITERATIONS = 30
_REGULARISATION = 0.001
_LOOKBACK = 30 * MINUTE


class TokenClassifier:
    """A token set classifier whose models are saved as numbered versions in a folder."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._hashing = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=_N_FEATURES,
            binary=True,
        )

    def train(self, examples: DataFrame) -> None:
        """Fit a model to ``(tokens, label)`` rows and save it as the latest version."""
        # Add one empty example per class so that training works with few labels or a single class.
        prior = literal_table(
            examples.sparkSession, [(False,), (True,)], "label boolean"
        )
        weighted_examples = (
            examples.select("tokens", "label")
            .unionByName(prior.withColumn("tokens", array().cast("array<string>")))
            .groupBy("tokens", col("label").cast("double").alias("label"))
            .count()
        )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=_REGULARISATION,
            standardization=False,
            maxIter=_ITERATIONS,
            tol=1e-4,
        )
        model = estimator.fit(self._hashing.transform(materialize(weighted_examples)))
        if model.summary.totalIterations >= _ITERATIONS:
            _LOG.warning(
                "the model in %s may not have converged in %d iterations",
                self._folder.path,
                _ITERATIONS,
            )
        Publisher(self._folder).entry(next_version(self._folder), model.save)

    def score(self, events: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``score``, the latest model's probability that the event is malicious."""
        model = LogisticRegressionModel.load(latest_version(self._folder).path)
        predictions = model.transform(self._hashing.transform(events))
        score = vector_to_array(col("probability"))[1].alias("score")
        return predictions.select(*events.columns, score).drop("tokens")


def _token(name: str, *values: Column | str) -> Column:
    parts = (col(value) if isinstance(value, str) else value for value in values)
    return concat_ws(
        "|", lit(name), *(ifnull(p.cast("string"), lit("?")) for p in parts)
    )


def _word_tokens(name: str, text: Column) -> Column:
    """Return one token per distinct word. Digits are dropped because counters and ids only add cardinality."""
    words = regexp_extract_all(ifnull(text, lit("")), lit(r"[-/]*\p{L}+"), 0)
    return transform(array_distinct(words), lambda word: concat(lit(f"{name}|"), word))


def _log_bucket(count: Column | str) -> Column:
    return ceil(log1p(count))


def tokenize_processes(processes: DataFrame) -> DataFrame:
    """Build feature tokens for each process start from its parent, program, folder and full command line."""
    parent = program_name(trim("process_creator"))
    program = program_name("new_process_name")
    command_line = regexp_replace(
        lower("process_command_line"), r"[a-z0-9+/]{40,}=*", "blob"
    )
    tokens = concat(
        array(
            _token("parent", parent),
            _token("program", program),
            _token("launch", parent, program),
            _token("length", _log_bucket(length("process_command_line"))),
        ),
        _word_tokens("folder", folder_name(col("new_process_name"))),
        _word_tokens("command", command_line),
    )
    columns = (
        "arrived_at",
        "process_creator",
        "new_process_name",
        "process_command_line",
    )
    return deduplicate_events(processes, *columns).select(
        "event_id", "arrived_at", tokens.alias("tokens")
    )


def tokenize_logins(
    logins: DataFrame, history: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build feature tokens for each login from its attributes and recent activity for its source IP and host.

    Only ``history`` events that arrived strictly earlier are used, as in live scoring.
    """
    columns = ("arrived_at", "src_ip", "computer_name", "success")
    attempts = materialize(
        deduplicate_events(history.filter("success IS NOT NULL"), *columns)
    )
    features = materialize(
        deduplicate_events(logins, *columns, "event_code", "logon_type", "geo")
    )
    is_failure = ~col("success")
    for key in ("src_ip", "computer_name"):
        conditions = {f"{key}_failures": is_failure, f"{key}_entries": ~is_failure}
        features = materialize(
            summarize_nearby(
                features,
                attempts,
                [key],
                -_LOOKBACK,
                -MICROSECOND,
                conditions,
                time="arrived_at",
            )
        )
    is_private_ip = is_private_address(trim("src_ip"))
    is_disallowed_geo = is_disallowed(trim("geo"), policy)
    tokens = array(
        _token("outcome", "event_code", "success"),
        _token("origin", is_private_ip, is_disallowed_geo),
        _token("attempt", is_private_ip, "success"),
        _token("manner", is_private_ip, is_disallowed_geo, "success", "logon_type"),
        _token("source failures", _log_bucket("src_ip_failures")),
        _token("after failures", is_private_ip, "success", col("src_ip_failures") > 1),
        _token("source entries", "logon_type", _log_bucket("src_ip_entries")),
        _token("host failures", "success", _log_bucket("computer_name_failures")),
        _token("host entries", _log_bucket("computer_name_entries")),
    )
    return features.select("event_id", "arrived_at", tokens.alias("tokens"))


def _train_and_score(
    features: DataFrame, labels: DataFrame, cutoff: datetime, folder: Folder
) -> DataFrame:
    """Train on labelled events before the cutoff, then score all events at or after it."""
    is_before_cutoff = col("arrived_at") < cutoff
    classifier = TokenClassifier(folder)
    classifier.train(features.filter(is_before_cutoff).join(labels, "event_id"))
    predictions = classifier.score(features.filter(~is_before_cutoff))
    return predictions.join(labels, "event_id", "left").select(
        "event_id", "label", "score"
    )


def _filter_labelled_or_new(
    events: DataFrame, labels: DataFrame, cutoff: datetime
) -> DataFrame:
    """Drop unlabelled events before the cutoff, since neither training nor scoring needs their tokens."""
    is_labelled_or_new = isnotnull("label") | (col("arrived_at") >= cutoff)
    return (
        events.join(labels, "event_id", "left").filter(is_labelled_or_new).drop("label")
    )


def malicious_process_classifier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a malicious process classifier on analyst verdicts and score events at or after the cutoff."""
    processes, verdicts = read_tables(
        spark, data_dir, "process_events", "analyst_verdicts"
    )
    labels = lookup_table(get_event_labels(verdicts, "process"))
    features = tokenize_processes(_filter_labelled_or_new(processes, labels, cutoff))
    return _train_and_score(
        features, labels, cutoff, work_folder(spark, work_dir) / "process_model"
    )


def login_risk_classifier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Train a login risk classifier on verdicts and recent activity, and score logins at or after the cutoff."""
    logins, verdicts = read_tables(spark, data_dir, "login_events", "analyst_verdicts")
    labels = lookup_table(get_event_labels(verdicts, "login"))
    features = tokenize_logins(
        _filter_labelled_or_new(logins, labels, cutoff), logins, policy
    )
    return _train_and_score(
        features, labels, cutoff, work_folder(spark, work_dir) / "login_model"
    )
