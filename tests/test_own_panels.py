"""Test user-supplied panels, which are read by column name and can be modelled on any column."""

from datetime import date

import numpy as np
import pytest
from epipanel.plans.features import temporal_split
from epipanel.sources.csv_files import CsvSource
from tests.helpers import assert_rows_equal

COLUMNS = {
    "day": ("week_end", "date"),
    "share": ("ICU `share` (%)", "double"),
    "area": ("state", "string"),
}


def write_r_style_csv(pdf, path) -> str:
    """Write a CSV with an unnamed index column and NA for missing values, and return its path."""
    pdf.to_csv(path, na_rep="NA")
    return str(path)


def test_resolves_columns_despite_blank_duplicate_and_special_character_headers(
    spark, tmp_path
):
    lines = [
        '\ufeff"week_end",,x,x,State,ICU `share` (%),state',
        '2021-01-02,1,a,b,c,1e+02," two\nlines, ""quoted"" "',
        "2021-01-09,2,,,,Inf,NA",
        "NA,3,,,, ,state",
        '2021-01-16,4,,,,NaN,""',
    ]
    (tmp_path / "own.csv").write_bytes("\r\n".join(lines).encode())
    expected = [
        (date(2021, 1, 2), 100.0, ' two\nlines, "quoted" '),
        (None, None, "state"),
    ]
    expected += [(date(2021, 1, day), None, None) for day in (9, 16)]
    assert_rows_equal(CsvSource(spark, str(tmp_path)).read(COLUMNS), expected)


# Files deliberately corrupted for the test.
@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        (["week_end,state\n"], "lacks the column.* ICU"),
        ([""], "lacks the column"),
        (["week_end,state,state,{0}\n"], "several columns named state"),
        (["week_end,state,{0}\n2021-01-02,A,many\n"], "is no double: many"),
        (["week_end,state,{0}\n02/01/2021,A,1\n"], "is no date"),
        (["week_end,state,{0}\n2021-01-02,A\n"], "FAILED_READ_FILE"),
        (
            [
                "week_end,state,x,{0}\n2021-01-02,A,1,2\n",
                "week_end,state,{0},x\n2021-01-02,A,2,1\n",
            ],
            "is no date",
        ),
    ],
    ids=[
        "missing",
        "empty",
        "ambiguous",
        "bad number",
        "bad date",
        "short row",
        "files disagree",
    ],
)
def test_rejects_malformed_csv(spark, tmp_path, files, complaint):
    for i, content in enumerate(files):
        (tmp_path / f"{i}.csv").write_text(content.format(COLUMNS["share"][0]))
    with pytest.raises(Exception, match=complaint):
        CsvSource(spark, str(tmp_path)).read(COLUMNS).collect()
