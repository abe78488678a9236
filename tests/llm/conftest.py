import re

import pytest

ODD_TEXTS = [None, "", " \t\n ", "a", "A b  c", "x y", "naïve café", "日本語 テキスト", "🎉 \\ | ###", "word " * 3000]


def split(text):
    """Words as the corpus operators see them."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty, long and repeated texts, repeated rows and ids, copies and near copies."""
    base = " ".join(f"w{i}" for i in range(60))
    texts = ODD_TEXTS + [base, base, base.upper(), base + " end", "start " + base, base.replace("w30", "other"),
                         " ".join(f"v{i}" for i in range(30)) + " " + base]
    rows = [(i, t, "en" if i % 2 else None, "s", 0.5) for i, t in enumerate(texts)]
    rows += [rows[10], (None, base, None, None, None), (None, None, None, None, None), (3, "other text", "fr", "t", 1.0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, part double").repartition(3)
