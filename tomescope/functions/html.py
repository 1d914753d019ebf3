"""HTML listing descriptions to plain text.

Parsing HTML needs a real tokenizer (entities, comments, script and style
blocks), so this is the one rule that runs Python on executors: an
Arrow-batched pandas UDF around the standard-library parser.  Each batch is
converted in one call; no row crosses to the driver.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomescope.session import ship_package

_SKIPPED_ELEMENTS = {"script", "style"}


class _TextCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        self._data: list[str] = []  # since the last tag or comment
        self._skip_depth = 0

    def end_piece(self) -> None:
        if piece := "".join(self._data).strip():
            self.pieces.append(piece)
        self._data.clear()

    def handle_comment(self, data):
        self.end_piece()

    def handle_starttag(self, tag, attrs):
        self.end_piece()
        if tag in _SKIPPED_ELEMENTS:
            self._skip_depth += 1

    def handle_endtag(self, tag):
        self.end_piece()
        if tag in _SKIPPED_ELEMENTS and self._skip_depth:
            self._skip_depth -= 1

    def handle_data(self, data):
        if not self._skip_depth:
            self._data.append(data)


def html_text(markup: str | None) -> str | None:
    """Text nodes in document order, each stripped of white space, empty ones
    dropped, joined by one space.  ``None`` or ``""`` gives ``None``; markup
    without text gives ``""``."""
    if markup is None or markup == "":
        return None
    parser = _TextCollector()
    parser.feed(markup)
    parser.close()
    parser.end_piece()
    return " ".join(parser.pieces)


@F.pandas_udf(T.StringType())
def _html_to_text_udf(markup: pd.Series) -> pd.Series:
    return markup.map(html_text, na_action="ignore")


def html_to_text(col: Column) -> Column:
    """Plain text of an HTML column (see :func:`html_text`)."""
    ship_package()
    return _html_to_text_udf(col)
