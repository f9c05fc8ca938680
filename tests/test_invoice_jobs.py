import math
from datetime import datetime

from dropwise.jobs import invoice_intake, invoice_ratings, own_logic
from dropwise.plans.invoice_ratings import invoice_promoter_labels
from dropwise.sources.feeds import INVOICES
from tests.comparison import assert_rows_equal

VALID_INVOICE = {
    "invoice_id": "1",
    "unit_price": 10.0,
    "quantity": 2,
    "tax": 1.0,
    "total": 21.0,
    "sale_date": "1/5/2019",
    "sale_time": "13:08",
}


def test_custom_python_udf_is_callable_from_sql(bench):
    bench.drop(INVOICES, [{"rating": rating} for rating in (9.5, 3.0, math.nan, None)])

    bench.finish(
        own_logic.run_sql,
        INVOICES,
        schema=INVOICES.name,
        statement="SELECT mood(rating) AS mood FROM tills",
        view="tills",
        function_name="mood",
        function=lambda rating: "glad" if rating >= 5 else "sad",
    )

    assert_rows_equal(bench.rows(), [("glad",), ("sad",), ("sad",), (None,)])


def test_custom_pandas_udf_labels_invoices_in_batches(bench):
    bench.drop(INVOICES, [{"rating": 9.5}, {"rating": 3.0}])

    bench.finish(
        invoice_ratings.label_invoices,
        INVOICES,
        labeller=lambda ratings: ratings.astype(str),
        takes="series",
    )

    assert sorted(row[-1] for row in bench.rows()) == ["3.0", "9.5"]


def test_promoter_labels_do_not_use_python_udfs(spark, sample_dir, monkeypatch, capsys):
    original_job = invoice_ratings.label_invoices
    queries = []

    def capture_query(*args, **kwargs):
        queries.append(original_job(*args, **kwargs))
        return queries[-1]

    monkeypatch.setattr(invoice_ratings, "label_invoices", capture_query)
    invoice_promoter_labels(spark, sample_dir)

    queries[0].explain()
    plan = capsys.readouterr().out.partition("Physical Plan")[2]
    assert "CASE WHEN" in plan and "Python" not in plan


def test_restart_preserves_timestamps_of_stored_invoices(bench):
    bench.drop(INVOICES, [VALID_INVOICE])
    bench.finish(invoice_intake.stamp_invoices, INVOICES)
    (stored,) = bench.rows()
    bench.lose_last_commit()
    bench.drop(INVOICES, [VALID_INVOICE | {"invoice_id": "2"}])

    bench.finish(invoice_intake.stamp_invoices, INVOICES)

    first, second = sorted(bench.rows())
    assert first == stored and second[-1] > first[-1]


def test_deduplicates_resent_invoices_and_keeps_amendments(bench):
    original = VALID_INVOICE | {"rating": math.nan, "cogs": 0.0}
    for invoices in (
        [original, original],
        [original | {"cogs": -0.0}, original | {"total": 22.0}],
        [original],
    ):
        bench.drop(INVOICES, invoices)
        bench.finish(invoice_intake.drop_resent_invoices, INVOICES)

    assert sorted(row[INVOICES.columns.index("total")] for row in bench.rows()) == [
        21.0,
        22.0,
    ]


def test_invoices_are_accepted_with_event_time_or_quarantined(bench):
    refund = VALID_INVOICE | {"quantity": -2, "tax": -1.0, "total": -21.0}
    bench.drop(
        INVOICES,
        [
            VALID_INVOICE,
            refund,
            VALID_INVOICE | {"tax": 1.03, "rating": 99.0},
            VALID_INVOICE | {"rating": 99.0},
        ],
    )

    bench.finish(invoice_intake.validate_invoices, INVOICES)

    assert [row[-1] for row in bench.rows("accepted")] == 2 * [
        datetime(2019, 1, 5, 13, 8)
    ]
    assert sorted(row[-1] for row in bench.rows("quarantine")) == [
        "bad_rating",
        "tax_mismatch",
    ]


def test_scorecard_upserts_only_changed_day_and_computes_it_once(bench):
    for days in (["1/5/2019", "1/6/2019"], ["1/6/2019"]):
        bench.drop(INVOICES, [VALID_INVOICE | {"sale_date": day} for day in days])
        query = bench.finish(invoice_ratings.score_branches, INVOICES)

    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsUpdated, state.numRowsTotal) == (1, 2)
    assert_rows_equal(
        [(row[0].day, *row[3:5]) for row in bench.rows()], [(5, 1, 21.0), (6, 2, 42.0)]
    )
