"""End-to-end CLI tests, from the initial backfill to reporting."""

from __future__ import annotations

import pytest

from loanmart import cli
from loanmart.plans.backfill import backfill_scratch_mart
from loanmart.registry import QUERIES
from tests.awkward_rows import make_loan_row, make_late_row
from tests.support import assert_rows, write_inputs, write_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _cores: spark)


def test_mart_lifecycle_end_to_end(spark, tmp_path):
    loan_rows = [
        make_loan_row("L1", "2025-06-01", 2, overdue_amt="100"),
        make_loan_row("L2", "2025-07-01", 2),
    ]
    feeds_dir = write_inputs(tmp_path / "feeds", {"loan_feed": loan_rows})
    root = tmp_path / "mart"
    late_path = tmp_path / "late.parquet"
    corrections_path = tmp_path / "corrections.parquet"
    write_rows(
        late_path,
        "loan_late_rows",
        [make_late_row(1, 0, make_loan_row("L3", "2025-07-01", 2))],
    )
    write_rows(
        corrections_path,
        "loan_late_rows",
        [make_late_row(2, 0, make_loan_row("L2", "2025-07-01", 2, overdue_amt="300"))],
    )

    for command in (
        f"backfill {feeds_dir} {root} --start 2025-06-01 --through 2025-06-01 --days-past-due 60 --month-on-book 2",
        f"resume {root}",
        f"month {root} 2025-07-01",
        f"late {root} loans {late_path}",
        f"correct {root} {corrections_path}",
        f"build {root} label_store --months 2025-07-01",
        f"query loan_months {root} --output {tmp_path}/report",
    ):
        cli.main(command.split())

    labels_df = spark.read.parquet(f"{root}/gold/label_store").select(
        "loan_id", "label", "label_def"
    )
    assert_rows(
        labels_df,
        [("L1", 0, "60dpd_2mob"), ("L2", 1, "60dpd_2mob"), ("L3", 0, "60dpd_2mob")],
    )
    report_df = spark.read.parquet(f"{tmp_path}/report").select("loan_id", "dpd")
    assert_rows(report_df, [("L1", 31), ("L2", 91), ("L3", 0)])


def test_updates_label_definition_and_end_dates_without_backfill(
    spark, empty_dir, tmp_path
):
    root = tmp_path / "mart"
    csv_path = tmp_path / "loans.csv"
    header = "loan_id,customer_id,installment_num,snapshot_date,Desk"
    csv_path.write_text(f"{header}\nL1,C1,2,2025-11-01,07\nL2,C2,3,2025-12-01,08")

    def run_and_read_labels(command):
        cli.main(command.split())
        return QUERIES["label_store"](spark, str(root)).select("loan_id", "label_def")

    assert_rows(
        run_and_read_labels(
            f"backfill {empty_dir} {root} --start 2025-11-01 --csv loans={csv_path}"
        ),
        [],
    )
    assert_rows(
        run_and_read_labels(
            f"build {root} label_store --days-past-due 5 --month-on-book 2"
        ),
        [("L1", "5dpd_2mob")],
    )
    assert_rows(
        run_and_read_labels(
            f"configure {root} --loans-end 2025-12-01 --month-on-book 3"
        ),
        [("L2", "30dpd_3mob")],
    )
    assert_rows(
        spark.read.parquet(f"{root}/silver/loans").select("desk"), [("07",), ("08",)]
    )
    cli.main(["purge", str(root), "2025-12-01"])
    assert_rows(
        QUERIES["bronze_loans"](spark, str(root)).select("customer_id", "desk"),
        [("C2", "08")],
    )


def test_stream_resumes_from_checkpoint(spark, empty_dir, tmp_path):
    root = backfill_scratch_mart(spark, empty_dir).root
    command = ["stream", root, "monthly_arrears", str(tmp_path)]
    cli.main(command)
    for batch_name in ("first", "second"):
        write_rows(
            tmp_path / f"{batch_name}.parquet",
            "loan_feed",
            [make_loan_row(batch_name, "2024-01-01", 1)],
        )
        cli.main(command)
    assert_rows(
        spark.read.parquet(f"{root}/live/monthly_arrears").select(
            "row_count", "balance_total"
        ),
        [(2, 1000.0)],
    )


def test_lists_every_query_with_one_line_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "command",
    ["month a 2024-07-15", "month a 2024-07-01", "query b a", "backfill a b --csv c=d"],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit):
        cli.main(command.split())
