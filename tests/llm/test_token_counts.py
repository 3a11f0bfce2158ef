import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mirrorline.llm import token_counts
from tests.llm.helpers import ODD_TEXTS

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WHOLE = Tokenizer.from_file(PATH)


def lengths(texts):
    return [len(e.ids) for e in WHOLE.encode_batch(texts, add_special_tokens=False)]


def test_odd_rows(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS)]
    table = spark.createDataFrame(rows * 2, "id long, text string, n string")
    found = token_counts.count_tokens(table, PATH).collect()
    want = dict(enumerate(lengths([t or "" for t in ODD_TEXTS])))
    assert len(found) == 2 * len(rows) and all(r["n_tokens"] == want[r["id"]] and r["n"] == "clash" for r in found)
    assert token_counts.count_tokens(table.limit(0), PATH).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab1 \n\t\r'.é  \x1c\x85<|>"), max_size=30), min_size=1, max_size=4))
def test_cuts_change_no_count(texts):
    kept, token_counts._SEGMENT_CHARS = token_counts._SEGMENT_CHARS, 5
    try:
        assert token_counts.PieceCounter(lengths).count(texts) == lengths(texts)
    finally:
        token_counts._SEGMENT_CHARS = kept
