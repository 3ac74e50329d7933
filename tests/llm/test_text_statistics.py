"""Text statistics of the quality rules against plain Python."""

import pyarrow as pa
import pytest

from incidentlab.llm.rule_ensemble import STATISTICS, text_statistics
from incidentlab.llm.textscan import slices

TEXTS = ["", None, " \n\t ", "one", "A a A\n\nA a A\n  \nñandú 12, #x!", "é" * 300 + "\n", "same same\nsame same", "\n"]


def _plain(text):
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    length, n, n_lines = max(len(text), 1), max(len(words), 1), max(len(lines), 1)

    def share(characters):
        return sum(c in characters for c in text) / length

    return {"n_words": len(words), "word_length": len(text) / n, "distinct_share": len(set(words)) / n,
            "symbol_share": share("#*$%&|<>{}[]\\^~_=@"), "mark_share": share("!?.,;:"),
            "capital_share": share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "digit_share": share("0123456789"),
            "line_words": len(words) / n_lines, "distinct_line_share": len(set(lines)) / n_lines}


@pytest.mark.parametrize("slice_bytes", [1, 1 << 20])
def test_statistics_equal_plain_python(slice_bytes):
    found = []
    for texts in slices(pa.array(TEXTS), slice_bytes):
        columns = text_statistics(texts)
        found += [{s: columns[s][i] for s in STATISTICS} for i in range(texts.count)]
    assert found == [pytest.approx(_plain(t or "")) for t in TEXTS]
