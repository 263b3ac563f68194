"""Hand-computed cases for decoding, encoding, text parsing, formulas and labels."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import cell_amount, cell_label, parse_amount_text, round_half_up_ratio
from ledgerlens.operators import peers, reports, scoring, training
from ledgerlens.schema import RATIO_FIELDS, REPORT_FIELDS, REPORT_SCHEMA
from ledgerlens.sources.messages import decode_reports, encode_reports
from ledgerlens.sources.filings import filing_line_items


def _messages(spark, values):
    rows = [(None, v.encode("utf-8"), "t", 0, i, None, 0) for i, v in enumerate(values)]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    return spark.createDataFrame(rows, schema)


def test_decode_rules(spark):
    # Made-up message payloads covering each decoding rule.
    values = [
        '{"ticker": "AAA", "year": 2019, "total_revenue": 5.5}',
        '{"ticker": "AAA", "year": 2019, "ebit": NaN}',
        '{"ticker": "AAA", "year": "q", "ebit": 1.0}',
        '{"ticker": "AAA", "year": 2019, "extra": {"a": 1}, "ebit": 2.0}',
        "oops",
        "",
        '{"ticker": "AAA", "year": 20',
        '{"year": 2019}',
    ]
    rows = {r.offset: r for r in decode_reports(_messages(spark, values), ["offset"]).collect()}
    assert rows[0].total_revenue == 5.5 and rows[0].market_cap is None
    assert math.isnan(rows[1].ebit)
    assert rows[2].year is None and rows[2].ebit == 1.0 and rows[2].ticker == "AAA"
    assert rows[3].ebit == 2.0
    for i in (4, 5, 6):
        assert all(rows[i][f] is None for f in REPORT_FIELDS)
    bad = {r.offset: r.reason for r in reports.bad_messages(_messages(spark, values)).collect()}
    assert bad == {2: "no_year", 4: "unparsable", 5: "unparsable", 6: "unparsable", 7: "no_ticker"}


def test_encode_decode_round_trip(spark):
    rows = [
        ("A\"b", 2019, "2019-12-31", 1.0, float("nan"), None, -0.5, 1e300, 2.5e-7, 3.0, None,
         0.1 + 0.2, 37.8757, None, float("inf")),
        ("ÄÖ", None, None, None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    msgs = encode_reports(df).select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    back = decode_reports(msgs, keep=[]).collect()
    assert msgs.first().key == "A\"b".encode("utf-8")

    def norm(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(norm, back), key=str) == sorted(map(norm, rows), key=str)
    text = msgs.first().value.decode("utf-8")
    assert '"net_income": NaN' in text and '"current_assets": null' in text


@pytest.mark.parametrize(
    "text, value, bad",
    [
        (" 12.5 ", 12.5, False),
        ("-3e2", -300.0, False),
        ("NaN", "nan", False),
        (None, None, False),
        ("n/a", None, True),
        ("1,204,377", None, True),
        ("12.5.3", None, True),
        ("--", None, True),
    ],
)
def test_amount_text(spark, text, value, bad):
    v, b = parse_amount_text(F.col("t"))
    row = spark.createDataFrame([(text,)], "t string").select(v.alias("v"), b.alias("b")).first()
    if value == "nan":
        assert math.isnan(row.v)
    else:
        assert row.v == value
    assert row.b is bad


@pytest.mark.parametrize(
    "cell, label, amount",
    [
        ("<b>TOTAL&nbsp;REVENUE</b><sup>(1)</sup>", "TOTAL REVENUE", None),
        ("  Net\n  Income ", "Net Income", None),
        ("$ 1,000.50", None, 1000.5),
        ("(250)", None, -250.0),
        ("-250", None, -250.0),
        ("€1,234", None, 1234.0),
        ("—", None, 0.0),
        ("-", None, 0.0),
        ("n/a", None, None),
        ("$&nbsp;12", None, None),
        ("<span>1,000</span>", None, 1000.0),
    ],
)
def test_html_cells(spark, cell, label, amount):
    row = spark.createDataFrame([(cell,)], "c string").select(
        cell_label(F.col("c")).alias("l"), cell_amount(F.col("c")).alias("a")
    ).first()
    if label is not None:
        assert row.l == label
    else:
        assert row.a == amount


def test_filing_first_matching_row_wins(spark):
    # A made-up filing page: a header row, a repeated label and an unmapped row.
    html = (
        "<table><tr><th>Item</th><th>FY</th></tr>"
        "<tr><td>Total Revenue</td><td>$ 100</td></tr>"
        "<tr><td>TOTAL REVENUE</td><td>999</td></tr>"
        "<tr><td>Goodwill &amp; Other</td><td>5</td></tr>"
        "<tr><td>EBIT<sup>(2)</sup></td><td>(7.5)</td></tr></table>"
    )
    filings = spark.createDataFrame(
        [(1, "AAA", "10-K", "income", None, None, html)],
        "filing_id long, ticker string, form string, statement string, period_end date, "
        "filed_at timestamp, html string",
    )
    items = {r.line_item: r.value for r in filing_line_items(filings).collect()}
    assert items == {"Total Revenue": 100.0, "EBIT": -7.5}


def _one_report(spark, **amounts):
    base = {f: 0.0 for f in REPORT_FIELDS[3:]}
    base.update(amounts)
    row = ("AAA", 2020, "2020-12-31", *[base[f] for f in REPORT_FIELDS[3:]])
    return spark.createDataFrame([row], REPORT_SCHEMA)


def test_formula_and_ratios(spark):
    df = _one_report(
        spark, total_assets=1000.0, current_assets=400.0, current_liabilities=200.0,
        total_liabilities=500.0, stockholders_equity=500.0, retained_earnings=300.0,
        ebit=100.0, market_cap=1500.0, total_revenue=1200.0, net_income=60.0,
    )
    z = scoring.z_scores(df).first()
    assert [round(x, 12) for x in (z.X1, z.X2, z.X3, z.X4, z.X5)] == [0.2, 0.3, 0.1, 3.0, 1.2]
    assert z.Z_Score == 3.99 and z.Health_Zone == "Safe (Green)"
    r = training.financial_ratios(df).first()
    assert [round(r[c], 12) for c in RATIO_FIELDS] == [2.0, 0.05, 0.12, 0.06, 1.0, 0.5]


def test_missing_amounts_give_null_score(spark):
    df = _one_report(spark, total_assets=1000.0, total_liabilities=10.0, market_cap=float("nan"))
    z = scoring.z_scores(df).first()
    assert z.X4 is None and z.Z_Score is None and z.Health_Zone == "Distress (Red)"
    zero = scoring.z_scores(_one_report(spark, total_assets=0.0)).first()
    assert zero.X1 is None and zero.Z_Score is None


def test_labels_hand_case(spark):
    # One company: threshold, growth, a gap to a zero price, a zero divisor and a last report.
    rows = [(2019, 100.0), (2020, 105.0), (2021, 126.0), (2023, 0.0), (2024, 50.0)]
    df = spark.createDataFrame([("AAA", y, c) for y, c in rows], "ticker string, year int, close_price double")
    out = {r.year: r for r in training.growth_labels(df).collect()}
    assert out[2019].label == 0.0 and abs(out[2019].yearly_return - 0.05) < 1e-12
    assert out[2020].label == 1.0
    assert out[2021].yearly_return == -1.0 and out[2021].label == 0.0
    assert out[2023].yearly_return is None and out[2023].label == 0.0
    assert out[2024].next_year_price is None
    consecutive = {r.year: r for r in training.growth_labels(df, consecutive=True).collect()}
    assert consecutive[2021].next_year_price is None


@pytest.mark.parametrize(
    "cents, count, expected",
    [(299, 1, 2.99), (425, 2, 2.13), (-425, 2, -2.13), (424999, 2000, 2.12), (2391, 8, 2.99),
     (1, 3, 0.0), (0, 5, 0.0)],
)
def test_exact_mean_rounding(spark, cents, count, expected):
    """A mean of scores from their sum in hundredths, rounded half away from zero."""
    value = spark.range(1).select(
        round_half_up_ratio(F.lit(cents), F.lit(count)).alias("v")
    ).first().v
    assert value == expected


def test_peer_ranks_ties_and_nulls(spark):
    scored = spark.createDataFrame(
        [("A", 1, 3.0), ("B", 1, 2.0), ("C", 1, 2.0), ("D", 1, None), ("E", 1, None), ("F", 1, 1.0)],
        "ticker string, year int, Z_Score double",
    )
    ranks = {r.ticker: r.Rank for r in peers.peer_ranks(scored).collect()}
    assert ranks == {"A": 1, "B": 2, "C": 2, "F": 4, "D": 5, "E": 5}


def test_results_ignore_partitioning(spark, sf001):
    from ledgerlens.sources.messages import read_message_table

    msgs = read_message_table(spark, sf001)
    one = peers.leaderboard(scoring.z_scores(reports.latest_reports(decode_reports(msgs))))
    many = peers.leaderboard(
        scoring.z_scores(reports.latest_reports(decode_reports(msgs.repartition(7))))
    )
    assert one.collect() == many.collect()


@pytest.mark.parametrize("partitions", [1, 5, 16])
def test_peer_ranks_match_brute_force_on_hot_group(spark, partitions):
    import random

    rng = random.Random(7)
    rows = []
    for i in range(3000):
        year = 2020 if i < 2000 else rng.choice([2019, 2021, None])
        score = None if rng.random() < 0.05 else round(rng.uniform(-3, 8), 1)
        rows.append((f"T{i}", year, score))
    df = spark.createDataFrame(rows, "ticker string, year int, Z_Score double").repartition(partitions)
    got = {r.ticker: r.Rank for r in peers.peer_ranks(df).collect()}

    def better(a, b):
        return b is not None and (a is None or b > a)

    expected = {}
    for t, y, z in rows:
        expected[t] = 1 + sum(1 for _, y2, z2 in rows if y2 == y and better(z, z2))
    assert got == expected


def test_zone_null_label_and_threshold(spark):
    from ledgerlens.operators.scoring import health_zone_expr

    df = spark.createDataFrame([(None,), (3.0,), (1.0,)], "z double")
    zones = [r.zone for r in df.select(health_zone_expr(F.col("z"), null_label="Unscored").alias("zone")).collect()]
    assert zones == ["Unscored", "Safe (Green)", "Distress (Red)"]
    prices = spark.createDataFrame([("A", 1, 100.0), ("A", 2, 104.0)], "ticker string, year int, close_price double")
    labels = {r.year: r.label for r in training.growth_labels(prices, threshold=0.03).collect()}
    assert labels[1] == 1.0


def test_random_split_method_keeps_every_row(spark, sf001):
    from ledgerlens.operators import ml
    from ledgerlens.plans import training as jobs

    scaled = ml.scaled_features(jobs.training_set(spark, sf001))
    split = ml.train_test_split(scaled, method="random")
    assert split.count() == scaled.count()
    assert set(r.side for r in split.select("side").distinct().collect()) == {"train", "test"}


def test_text_fields_must_be_json_strings(spark):
    # Made-up payloads: a numeric ticker and an array report date are the wrong JSON type.
    values = ['{"ticker": 12, "year": 2019, "report_date": ["2019-12-31"], "ebit": 1.0}']
    (row,) = decode_reports(_messages(spark, values), ["offset"]).collect()
    assert row.ticker is None and row.report_date is None and row.ebit == 1.0


def test_doubling_amounts_keeps_ratios_and_scores(spark, sf001):
    from ledgerlens.plans import reports as jobs
    from ledgerlens.schema import AMOUNT_FIELDS

    current = jobs.latest_reports(spark, sf001)
    doubled = current.withColumns({c: F.col(c) * 2 for c in AMOUNT_FIELDS if c != "close_price"})

    def view(df):
        z = scoring.z_scores(df).select("ticker", "year", "Z_Score", "Health_Zone")
        r = training.financial_ratios(df).select("ticker", "year", *RATIO_FIELDS)
        return sorted(map(tuple, z.join(r, ["ticker", "year"]).collect()), key=str)

    assert view(doubled) == view(current)


@pytest.mark.parametrize("name", ["z_scores", "peer_stats_by_year", "peer_ranks", "bad_messages"])
def test_results_ignore_input_partitioning(spark, sf001, name):
    from ledgerlens.operators import reports as report_ops
    from ledgerlens.sources.messages import read_message_table

    msgs = read_message_table(spark, sf001)
    shuffled = msgs.repartition(5).orderBy(F.rand(3))

    def run(m):
        if name == "bad_messages":
            return report_ops.bad_messages(m)
        scored = scoring.z_scores(report_ops.latest_reports(decode_reports(m)))
        if name == "peer_stats_by_year":
            return peers.peer_stats(scored)
        if name == "peer_ranks":
            return peers.peer_ranks(scored.select("ticker", "year", "Z_Score"))
        return scored

    def rows(df):
        return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=str)

    assert rows(run(shuffled)) == rows(run(msgs))


@pytest.mark.parametrize("partitions", [3, 12])
def test_leaderboard_matches_brute_force_on_hot_year(spark, partitions):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rng = random.Random(11)
    rows = []
    for i in range(1500):
        year = 2020 if i < 1000 else rng.choice([2018, 2019])
        score = None if rng.random() < 0.03 else round(rng.choice([rng.uniform(-2, 6), 4.0, 4.5]), 2)
        rows.append((f"T{i:04d}", year, score))
    df = spark.createDataFrame(rows, "ticker string, year int, Z_Score double").withColumn(
        "Health_Zone", scoring.health_zone_expr(F.col("Z_Score"))
    ).repartition(partitions)
    got = {(r.year, r.ticker): r for r in peers.leaderboard(df).collect()}

    def half_up(x):
        return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))

    expected = {}
    for year in {y for _, y, _ in rows}:
        group = [(t, z) for t, y, z in rows if y == year]
        cents = [round(z * 100) for _, z in group if z is not None]
        n, s, q = len(cents), sum(cents), sum(c * c for c in cents)
        mean = float((Decimal(s) / Decimal(n) / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        std = half_up(math.sqrt((n * q - s * s) / (n * (n - 1))) / 100) if n >= 2 else 0.0
        for t, z in group:
            rank = 1 + sum(1 for _, z2 in group if z2 is not None and (z is None or z2 > z))
            if rank <= 5:
                perf = "Outperforming" if z is not None and z > mean else "Underperforming"
                anomaly = "YES" if z is not None and abs(z - mean) > 2 * std else "No"
                expected[(year, t)] = (rank, z, perf, anomaly, mean)
    assert set(got) == set(expected)
    for key, (rank, z, perf, anomaly, mean) in expected.items():
        r = got[key]
        assert (r.Rank, r.Z_Score, r.Performance, r.Is_Anomaly, r.Yearly_Avg_Z) == (rank, z, perf, anomaly, mean)
