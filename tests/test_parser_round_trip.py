"""Round trip of generated quote lines through the parser.

Field values are generated text (not real companies): any characters
except line breaks, including commas, quotes and spaces.
"""

import datetime as dt

from hypothesis import given, settings, strategies as st

from bourse import schemas
from bourse.sources.quote_lines import parse_quote_lines

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\n"),
               max_size=12)


def _csv(value: str) -> str:
    if any(c in value for c in ',"') or value.startswith('"'):
        return '"' + value.replace('"', '""') + '"'
    return value


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT, TEXT, TEXT,
                          st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False,
                                                         width=32)),
                          st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31))),
                min_size=40, max_size=40))
def test_generated_lines_round_trip(spark, rows):
    lines, expected = [], {}
    for i, (ticker, name, sector, industry, close, date) in enumerate(rows):
        row_id = i + 1
        ticker = ticker.strip(" \t") or "T"
        fields = [str(row_id), ticker, name, sector, industry,
                  "" if close is None else repr(close), "1.5", "2.5", "900.0",
                  f"{date.year}-{date.month}-{date.day}"]
        text = ",".join(_csv(f) for f in fields)
        lines.append((i, "gen.csv", i + 1, text))
        expected[row_id] = (ticker, name, sector, industry, close, date)
    df = spark.createDataFrame(lines, schemas.QUOTE_LINES)
    got = {r.row_id: (r.ticker, r.name, r.sector, r.industry, r.close, r.date)
           for r in parse_quote_lines(df).collect()}
    assert got == expected
