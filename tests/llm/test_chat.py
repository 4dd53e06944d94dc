"""Round trips of formatted conversations, loss spans, and templates that rewrite history.

All turns in this file are made up for the test.
"""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from tripkit.llm.chat import escaped, format_conversations, marked_turns, read_back, read_turns, render_with_spans, unescaped

TEXT = st.lists(st.sampled_from(["<", "\\", "|", "<|im_end|>", "<|im_start|>assistant\n", "\n", "%0A", "a", "é"]), max_size=8).map("".join)


@given(st.lists(st.tuples(st.one_of(st.just("assistant"), TEXT), TEXT), max_size=6))
def test_round_trip_and_loss(turns):
    out, spans, loss, rewrites = render_with_spans(marked_turns, turns)
    assert read_turns(out) == turns and rewrites is None
    assert [unescaped(out[a:b]) for a, b in loss] == [t for r, t in turns if r == "assistant"]
    assert [read_turns(out[a:b]) for a, b in spans] == [[t] for t in turns]
    assert all("<|" not in escaped(t) for _, t in turns)


def test_rewriting_template_is_found():
    last_only = lambda turns: "".join(f"[{r}]{t if k == len(turns) - 1 or r == 'user' else '...'}" for k, (r, t) in enumerate(turns))
    out, spans, loss, rewrites = render_with_spans(last_only, [("user", "a"), ("assistant", "long"), ("user", "b")])
    assert (spans, loss, rewrites) == ([], [], 2) and out == "[user]a[assistant]...[user]b"


def test_table(spark):
    rows = [(1, 1, "assistant", "yes"), (1, 0, "user", "hi"), (2, None, "assistant", None), (2, 0, None, "x"), (3, 0, "user", "a"), (3, 0, "user", "a")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, said int")
    found = {r.conv_id: r for r in read_back(format_conversations(df)).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in found.items()} == {1: (2, 3), 2: (2, 0), 3: (2, 0)}
    assert found[1].turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\nyes\n").hexdigest()
    assert found[2].turns_sha256 == hashlib.sha256(b"assistant\n\n\nx\n").hexdigest()
    assert format_conversations(df.limit(0)).count() == 0


def test_rows_without_an_id_stay_apart(spark):
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (None, 1, "assistant", "b"), (7, 0, "user", "c"), (7, 1, "user", "d")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = [(r.conv_id, r.n_turns, r.loss_chars) for r in read_back(format_conversations(df)).collect()]
    assert sorted(found, key=str) == sorted([(None, 1, 0), (None, 1, 1), (None, 1, 1), (7, 2, 0)], key=str)
