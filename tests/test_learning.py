"""Tests for the ML jobs: model quality on held-out days, data leakage, and edge cases."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loglathe.learning.anomalies import run_unusual_host_hours
from loglathe.learning.causes import (
    classify_incident_causes,
    extract_incident_symptoms,
    run_incident_cause_classifier,
)
from loglathe.learning.clusters import (
    cluster_problem_messages,
    run_problem_message_clusters,
)
from loglathe.learning.forecast import (
    evaluate_hourly_forecast,
    run_hourly_volume_forecast,
)
from loglathe.learning.incidents import (
    train_and_evaluate_incident_model,
    build_minute_features,
    run_incident_minute_classifier,
    score_minutes,
)
from loglathe.learning.levels import (
    train_and_evaluate_level_model,
    run_level_from_message,
)
from loglathe.learning.suggestions import run_suggest_search_patterns
from loglathe.learning.templates import PLACEHOLDER, run_learned_message_templates
from loglathe.sources.models import load_model
from loglathe.sources.small import create_small_df
from loglathe.sources.tables import SCHEMAS, read_log_lines, read_table
from tests.support import (
    assert_same_rows,
    parse_log_entries,
    entry,
    find_pattern_instances,
    make_lines_df,
    make_numbered_lines,
    collect_rows,
    read_table_rows,
    write_test_tables,
)

NEXT_DAY = date(2025, 1, 11)


def read_metrics(spark, work_dir):
    return dict(collect_rows(spark.read.parquet(str(work_dir / "metrics"))))


def truncate_to_hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def test_level_model_beats_majority_class_baseline(spark, fleet_dir, tmp_path):
    entries = parse_log_entries(fleet_dir)
    last_day = max(record.row.log_date for record in entries)
    test_rows = [
        (*record.row[:2], record.level)
        for record in entries
        if record.row.log_date == last_day
    ]
    predictions = collect_rows(run_level_from_message(spark, fleet_dir, str(tmp_path)))
    assert_same_rows([row[:3] for row in predictions], test_rows)

    accuracy = np.mean([level == predicted for *_, level, predicted in predictions])
    baseline = np.mean([level == "INFO" for *_, level in test_rows])
    assert accuracy >= baseline + 0.15
    expected = {"accuracy": accuracy, "baseline_accuracy": baseline}
    assert read_metrics(spark, tmp_path) == pytest.approx(expected)


def test_level_model_ignores_test_labels_and_can_be_loaded(spark, tmp_path):
    train_rows = make_numbered_lines(
        [entry("disk failed", "ERROR")] * 5 + [entry("all fine", "DEBUG")] * 9
    )
    messages = ["disk failed", "", "never seen \N{GRINNING FACE}"]
    test_rows = make_numbered_lines(
        [entry(text, "WARN") for text in messages * 20], file_id=2, log_date=NEXT_DAY
    )
    result = train_and_evaluate_level_model(
        make_lines_df(spark, train_rows + test_rows), str(tmp_path)
    )
    expected = ["ERROR", "DEBUG", "DEBUG"]
    assert [row[3] for row in sorted(collect_rows(result.predictions))] == expected * 20

    inference_df = create_small_df(spark, zip(messages), "message string")
    scored = load_model(spark, str(tmp_path)).transform(inference_df)
    assert [row.predicted_level for row in scored.collect()] == expected


def test_predicted_level_is_null_without_training_data(spark, tmp_path):
    result = train_and_evaluate_level_model(
        make_lines_df(spark, make_numbered_lines([entry()])), str(tmp_path)
    )
    assert collect_rows(result.predictions) == [(1, 1, "INFO", None)]
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))


def test_level_model_trains_on_single_empty_message(spark, tmp_path):
    rows = make_numbered_lines([entry("", "TRACE")]) + make_numbered_lines(
        [entry()], file_id=2, log_date=NEXT_DAY
    )
    result = train_and_evaluate_level_model(make_lines_df(spark, rows), str(tmp_path))
    assert collect_rows(result.predictions) == [(2, 1, "INFO", "TRACE")]


def test_incident_model_meets_auc_threshold(spark, fleet_dir, tmp_path):
    scored = (
        run_incident_minute_classifier(spark, fleet_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    n_positive = scored["in_incident"].sum()
    n_negative = (~scored["in_incident"]).sum()
    ranks = scored["score"].rank()[scored["in_incident"]]
    auc = (ranks.sum() - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)
    assert auc >= 0.7 and scored["score"].between(0, 1).all()
    assert read_metrics(spark, tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )

    features = build_minute_features(read_log_lines(spark, fleet_dir))
    rescored = score_minutes(load_model(spark, str(tmp_path / "model")), features)
    assert set(scored["score"]) <= {
        score for (score,) in collect_rows(rescored.select("score"))
    }


def test_incident_scores_have_no_future_data_or_test_label_leakage(
    spark, awkward_dir, tmp_path
):
    lines = read_log_lines(spark, awkward_dir)
    incidents = read_table(spark, awkward_dir, "incidents")
    scored = collect_rows(
        train_and_evaluate_incident_model(lines, incidents, str(tmp_path)).predictions
    )
    closed_incidents = [
        row for row in read_table_rows(awkward_dir, "incidents") if row[3]
    ]
    minutes = {
        (record.row.service, record.ts.replace(second=0, microsecond=0))
        for record in parse_log_entries(awkward_dir)
        if record.row.log_date >= date(2025, 3, 9)
    }
    expected_labels = [
        (
            service,
            minute,
            any(
                row[1] == service and row[2] <= minute < row[3]
                for row in closed_incidents
            ),
        )
        for service, minute in minutes
    ]
    assert_same_rows([row[:3] for row in scored], expected_labels)

    truncated_lines = lines.where("log_date < '2025-03-10' OR line < '02:30'")
    train_incidents = incidents.where(
        F.col("started_at").cast("date") < date(2025, 3, 9)
    )
    rescored = train_and_evaluate_incident_model(
        truncated_lines, train_incidents, str(tmp_path)
    ).predictions
    expected = [
        (*row[:2], row[3]) for row in scored if row[1] < datetime(2025, 3, 10, 2, 30)
    ]
    assert len({row[2] for row in expected}) > 1
    assert_same_rows(collect_rows(rescored.drop("in_incident")), expected)


def test_all_minutes_score_zero_without_incidents(spark, awkward_dir, tmp_path):
    empty_incidents = create_small_df(spark, [], SCHEMAS["incidents"])
    lines = read_log_lines(spark, awkward_dir)
    result = train_and_evaluate_incident_model(lines, empty_incidents, str(tmp_path))
    assert {row[2:] for row in collect_rows(result.predictions)} == {(False, 0.0)}
    assert result.metrics == {"area_under_roc": None}


def test_forecast_beats_mean_baseline(spark, fleet_dir, tmp_path):
    entries = parse_log_entries(fleet_dir)
    days = sorted({record.row.log_date for record in entries})
    hourly_counts = Counter(
        (record.row.service, truncate_to_hour(record.ts)) for record in entries
    )
    train_counts = Counter(
        record.row.service for record in entries if record.row.log_date < days[-1]
    )
    hours = pd.date_range(days[-1], periods=24, freq="h").to_pydatetime()
    forecasts = collect_rows(
        run_hourly_volume_forecast(spark, fleet_dir, str(tmp_path))
    )
    actuals = [
        (service, hour, hourly_counts[service, hour])
        for service in train_counts
        for hour in hours
    ]
    assert_same_rows([row[:3] for row in forecasts], actuals)

    n_hours = 24 * (days[-1] - days[0]).days
    error = sum(abs(actual - forecast) for *_, actual, forecast in forecasts)
    baseline = sum(
        abs(actual - train_counts[service] / n_hours) for service, _, actual in actuals
    )
    assert error <= 0.9 * baseline
    expected = {"absolute_error": error, "baseline_absolute_error": baseline}
    assert read_metrics(spark, tmp_path) == pytest.approx(expected)


def test_forecast_has_no_test_day_leakage(spark, awkward_dir):
    def collect_forecasts(lines):
        return collect_rows(evaluate_hourly_forecast(lines).predictions.drop("actual"))

    lines = read_log_lines(spark, awkward_dir)
    masked_lines = lines.withColumn(
        "line", F.when(F.col("log_date") < date(2025, 3, 10), F.col("line"))
    )
    assert_same_rows(
        forecasts := collect_forecasts(masked_lines), collect_forecasts(lines)
    )
    assert len(forecasts) == 4 * 24 and all(
        0 <= forecast < math.inf for *_, forecast in forecasts
    )


@pytest.mark.parametrize("tables", ["fleet_dir", "awkward_dir"])
def test_host_hour_scores_match_squared_mahalanobis_distance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    flags_by_service = defaultdict(lambda: defaultdict(list))
    for record in parse_log_entries(data_dir):
        if record.row.host is not None:
            flags = [record.level == level for level in ("DEBUG", "WARN", "ERROR")]
            hour_rows = flags_by_service[record.row.service][
                record.row.host, truncate_to_hour(record.ts)
            ]
            hour_rows.append([*flags, bool(find_pattern_instances(record.message))])
    expected = []
    for service, host_hours in flags_by_service.items():
        features = np.array(
            [[math.log(len(rows)), *np.mean(rows, 0)] for rows in host_hours.values()]
        )
        covariance = np.cov(features.T, bias=True) + 0.0001 * np.eye(5)
        for (key, rows), deviation in zip(
            host_hours.items(), features - features.mean(0)
        ):
            score = float(deviation @ np.linalg.solve(covariance, deviation))
            expected.append((service, *key, len(rows), score))
    assert_same_rows(collect_rows(run_unusual_host_hours(spark, data_dir)), expected)


def test_clusters_align_with_logger_classes(spark, fleet_dir, tmp_path):
    problems = {
        e.row[:2]: e
        for e in parse_log_entries(fleet_dir)
        if e.level in ("WARN", "ERROR")
    }
    clustered = collect_rows(
        run_problem_message_clusters(spark, fleet_dir, str(tmp_path))
    )
    assert_same_rows([row[:2] for row in clustered], problems)

    logger_counts = defaultdict(Counter)
    cluster_by_message = {}
    for file_id, line_no, logger, cluster_no in clustered:
        logger_counts[cluster_no][logger.rpartition(".")[2]] += 1
        assert (
            cluster_by_message.setdefault(
                problems[file_id, line_no].message, cluster_no
            )
            == cluster_no
        )
    assert set(logger_counts) <= set(range(50))
    assert sum(max(counts.values()) for counts in logger_counts.values()) >= 0.6 * len(
        problems
    )

    summary = collect_rows(spark.read.parquet(str(tmp_path / "clusters")))
    expected = [
        (cluster_id, counts.total(), cluster_id)
        for cluster_id, counts in logger_counts.items()
    ]
    assert_same_rows(
        [
            (cluster_id, size, cluster_by_message[text])
            for cluster_id, size, text in summary
        ],
        expected,
    )


def test_single_empty_warning_forms_a_cluster(spark, tmp_path):
    lines = make_lines_df(
        spark, make_numbered_lines([entry("", "WARN"), entry(), None]) * 2
    )
    assert collect_rows(cluster_problem_messages(lines, str(tmp_path))) == [
        (1, 1, "app.A", 0)
    ]


def duplicate_first_line(lines, n_copies):
    """Expand line 1 into `n_copies` rows with distinct line numbers, keeping the other lines."""
    line_numbers = F.when(
        F.col("line_no") == 1, F.sequence(F.lit(2 - n_copies), F.lit(1))
    )
    return lines.withColumn(
        "line_no", F.explode(F.coalesce(line_numbers, F.array("line_no")))
    )


@pytest.mark.parametrize("n_wordings", [2, 5, 49])
def test_low_cardinality_messages_get_separate_clusters(spark, tmp_path, n_wordings):
    messages = [f"{'a' * n}x {'b' * n}y" for n in range(2, n_wordings + 2)]
    lines = make_lines_df(
        spark, make_numbered_lines(entry(message, "WARN") for message in messages * 2)
    )
    clusters = [
        row[3]
        for row in sorted(collect_rows(cluster_problem_messages(lines, str(tmp_path))))
    ]
    assert (
        len(set(clusters)) == n_wordings
        and clusters[:n_wordings] == clusters[n_wordings:]
    )


def test_frequent_messages_get_separate_clusters_despite_noise(spark, tmp_path):
    rng = random.Random(6)
    frequent = [f"{'a' * n}x {'b' * n}y" for n in range(2, 22)]
    noise = ["".join(rng.choices("cdefghijklmnop", k=8)) for _ in range(1_000)]
    lines = make_lines_df(
        spark,
        make_numbered_lines(entry(text, "WARN") for text in frequent * 400 + noise),
    )
    clusters = sorted(collect_rows(cluster_problem_messages(lines, str(tmp_path))))
    assert len({row[3] for row in clusters[:20]}) == 20


def test_models_use_rare_and_non_ascii_tokens_in_skewed_data(spark, tmp_path):
    rare_messages = {
        "disk failed": "ERROR",
        "диск сломан": "ERROR",
        "磁盘 已满": "ERROR",
        "été": "WARN",
    }
    texts = [
        entry("still waiting", "WARN"),
        *(entry(*item) for item in rare_messages.items()),
    ]
    rows = make_numbered_lines(texts + texts[1:] * 19) + make_numbered_lines(
        texts[1:], 2, file_id=2, log_date=NEXT_DAY
    )
    lines = duplicate_first_line(make_lines_df(spark, rows), 300_000)
    clusters = cluster_problem_messages(lines, str(tmp_path / "clusters")).groupBy(
        "cluster_no"
    )
    assert sorted(n for _, n in collect_rows(clusters.count())) == [
        21,
        21,
        21,
        21,
        300_000,
    ]
    predictions = train_and_evaluate_level_model(
        lines, str(tmp_path / "model")
    ).predictions
    assert [row[3] for row in sorted(collect_rows(predictions))] == list(
        rare_messages.values()
    )


def test_cause_model_meets_accuracy_threshold(spark, data_root, tmp_path):
    predictions = collect_rows(
        run_incident_cause_classifier(spark, f"{data_root}/sf0.1", str(tmp_path))
    )
    is_correct = [
        cause == predicted
        for _, cause, n_errors, predicted in predictions
        if cause and n_errors >= 5
    ]
    assert len(is_correct) >= 15 and np.mean(is_correct) >= 0.65


@pytest.mark.parametrize(
    "causes", [("disk", "network"), ("disk", "disk"), (None, None)]
)
def test_cause_model_ignores_test_labels_and_can_be_loaded(spark, tmp_path, causes):
    messages = ["no space left", "peer unreachable"] * 2
    lines = []
    incidents = []
    for i, (day, cause) in enumerate(zip([1, 2, 9, 10], [*causes, "memory", None])):
        texts = [entry(messages[i], "ERROR"), entry("late", "ERROR", "11:00:00.000")]
        lines += make_numbered_lines(texts, file_id=i, log_date=date(2025, 1, day)) * 2
        incidents.append((i, "shop", datetime(2025, 1, day, 10), None, cause))
    lines = make_lines_df(spark, lines)
    incidents = create_small_df(spark, incidents, SCHEMAS["incidents"])
    predictions = classify_incident_causes(lines, incidents, str(tmp_path))
    assert sorted(collect_rows(predictions))[-2:] == [
        (2, "memory", 1, causes[0]),
        (3, None, 1, causes[1]),
    ]
    if causes[0]:
        rescored = load_model(spark, str(tmp_path)).transform(
            extract_incident_symptoms(lines, incidents)
        )
        assert [row.predicted_cause for row in sorted(rescored.collect())] == [
            *causes,
            *causes,
        ]


def learn_templates(spark, directory, messages):
    data_dir = write_test_tables(
        directory, log_lines=make_numbered_lines(map(entry, messages))
    )
    return [
        row[3]
        for row in sorted(collect_rows(run_learned_message_templates(spark, data_dir)))
    ]


def test_templates_can_share_a_prefix_or_start_with_a_placeholder(spark, tmp_path):
    templates = [
        f"failed to {verb} <*>" for verb in ("open", "connect", "parse", "acquire")
    ]
    verbs = ["read", "lock", "mount", "bind", "send", "fetch"]
    templates += [f"could not {verb} {verb}er <*>" for verb in verbs]
    expected = templates * 200 + ["<*> rows written to disk"] * 500
    messages = [
        text.replace(PLACEHOLDER, str(i % 701)) for i, text in enumerate(expected)
    ]
    assert learn_templates(spark, tmp_path, messages) == expected


@pytest.mark.parametrize(
    "flood", ["heartbeat", "disk 7 is full", "heartbeat {0} of {1}"]
)
def test_high_volume_message_does_not_affect_other_templates(spark, tmp_path, flood):
    messages = [f"disk {i} is full" for i in range(50)]
    messages += [flood.format(i % 20, i) for i in range(60_000)]
    assert set(learn_templates(spark, tmp_path, messages)[:50]) == {"disk <*> is full"}


def test_high_volume_lines_are_assigned_and_counted_once(spark, tmp_path):
    messages = [f"disk {i} is full" for i in [*range(50), *[7] * 5_000]]
    lines = make_numbered_lines(map(entry, [*messages, "seen once"]))
    data_dir = write_test_tables(
        tmp_path / "data", log_lines=lines * 2 + lines[-1:] * 5_000
    )
    assignments = sorted(
        collect_rows(run_learned_message_templates(spark, data_dir, str(tmp_path)))
    )
    assert [row[3].replace(PLACEHOLDER, *row[4]) for row in assignments] == [
        *messages,
        "seen once",
    ]
    template_counts = spark.read.parquet(str(tmp_path / "templates")).select(
        "template", "n"
    )
    assert dict(collect_rows(template_counts)) == {
        "disk <*> is full": 5_050,
        PLACEHOLDER: 1,
    }


def test_known_templates_are_recovered(spark, tmp_path):
    rng = random.Random(4)
    values = ["apples", "pears", "plums", "figs", "limes", "17", "0x3f", "a-b"]
    templates = [
        "cache hit for <*>",
        "cache miss for <*>",
        "loaded <*> rows from <*> in time",
        "end req=<*> status=<*>",
        "shutting down",
    ]
    expected = rng.choices(templates, k=600)
    messages = [
        re.sub(re.escape(PLACEHOLDER), lambda _: rng.choice(values), text)
        for text in expected
    ]
    data_dir = write_test_tables(
        tmp_path, log_lines=make_numbered_lines(map(entry, [*messages, "seen once"]))
    )
    assignments = sorted(collect_rows(run_learned_message_templates(spark, data_dir)))
    assert [row[3] for row in assignments] == [*expected, PLACEHOLDER]


@pytest.mark.parametrize("tables", ["fleet_dir", "awkward_dir"])
def test_template_and_parameters_reconstruct_every_message(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assignments = collect_rows(run_learned_message_templates(spark, data_dir))
    reconstructed = [
        (
            file_id,
            line_no,
            "".join(
                map("".join, zip(text.split(PLACEHOLDER), [*values, ""], strict=True))
            ),
        )
        for file_id, line_no, _, text, values in assignments
    ]
    assert_same_rows(
        reconstructed,
        [(*record.row[:2], record.message) for record in parse_log_entries(data_dir)],
    )
    assert (
        len({row[2] for row in assignments})
        == len({row[3] for row in assignments})
        < 250
    )


def test_long_template_is_not_truncated(spark, tmp_path):
    prefix = " ".join(f"word{i}" for i in range(60_000))
    lines = make_numbered_lines(entry(f"{prefix} {i}") for i in range(6))
    assignments = run_learned_message_templates(
        spark, write_test_tables(tmp_path, log_lines=lines)
    )
    assert {row[3] for row in collect_rows(assignments)} == {f"{prefix} {PLACEHOLDER}"}


def test_suggests_incident_patterns_not_covered_by_saved_patterns(spark, tmp_path):
    normal_lines = [
        entry(f"served page {n} quickly", clock=f"{n % 24:02d}:00:00.000")
        for n in range(960)
    ]
    error_messages = [f"disk {n} is on fire" for n in range(30)] + [
        "peer has timed out"
    ] * 30
    data_dir = write_test_tables(
        tmp_path,
        log_lines=make_numbered_lines(
            normal_lines
            + [entry(text, "ERROR", "10:05:00.000") for text in error_messages]
        ),
        incidents=[
            (n, "shop", datetime(2025, 1, 10, 10), datetime(2025, 1, 10, 11), None)
            for n in (1, 2)
        ],
        search_patterns=[(1, None, "timed out$"), (2, None, ""), (3, None, "(")],
    )
    ((rank, regex, *counts, lift),) = collect_rows(
        run_suggest_search_patterns(spark, data_dir)
    )
    assert re.search(regex, "disk 77 is on fire")
    assert (rank, counts, lift) == (1, [30, 30, 0], pytest.approx(1020 / 100))


def test_suggested_regexes_report_correct_match_counts(spark, fleet_dir):
    messages = [record.message for record in parse_log_entries(fleet_dir)]
    suggestions = collect_rows(run_suggest_search_patterns(spark, fleet_dir))
    assert len(suggestions) >= 5
    for _, regex, n_in_incidents, _, n_elsewhere, _ in suggestions:
        n_matches = sum(bool(re.search(regex, text)) for text in messages)
        assert n_matches == n_in_incidents + n_elsewhere
