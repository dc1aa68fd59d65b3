"""Page verdicts and formatted conversations, on rows made up for the tests."""

from caseload.llm import chat_format, url_filter

RULES = [url_filter.Rule("block", "bad.org", "/"), url_filter.Rule("allow", "good.org", "/"), url_filter.Rule("allow", "bad.org", "/fine/")]


def test_page_verdicts(spark):
    rows = [
        (1, "http://www.BAD.org/x?y", None),
        (2, "http://bad.org/fine/1#a", ""),
        (3, "http://good.org/", "<a href='http://friend.com/a'>x</a>"),
        (4, "https://friend.com", None),
        (5, "https://linker.com/q", '<a class=x href="http://www.bad.org/x">x</a>'),
        (6, None, None),
        (6, "nonsense", None),
    ]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = sorted(tuple(r)[:5] for r in url_filter.judge_pages(pages, RULES).collect())
    assert found == [
        (1, "www.bad.org", "/x", "bad.org/", "block"),
        (2, "bad.org", "/fine/1", "bad.org/fine/", "allow"),
        (3, "good.org", "/", "good.org/", "allow"),
        (4, "friend.com", "", None, "allow"),
        (5, "linker.com", "/q", None, "block"),
        (6, "", "", None, "allow"),
        (6, "", "", None, "allow"),
    ]
    assert url_filter.judge_pages(pages.limit(0), RULES).count() == 0


def test_distrust_reaches_distant_hosts(spark):
    # Each host links to the next one, without naming a scheme; the last one is bad.
    rows = [(k, f"http://h{k}.com/", f'<a href="//h{k + 1}.com/x">x</a>') for k in range(14)] + [(14, "http://h14.com/", '<a href="//bad.org">x</a>')]
    pages = spark.createDataFrame([*rows, (15, "http://bad.org/", None)], "page_id int, url string, html string")
    assert {r.verdict for r in url_filter.judge_pages(pages, RULES).collect()} == {"block"}


def test_formatting_can_be_read_back(spark):
    rows = [
        (1, 1, "assistant", "b"), (1, 0, "user", "<|end|> <~|end|>"), (1, 2, "assistant", None),
        (2, 0, None, "</s>[INST]"), (2, 0, None, "</s>[INST]"), (None, 0, "user", ""),
    ]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    formatted = chat_format.format_conversations(turns)
    read = formatted.select("conv_id", "formatted", chat_format.read_turns(formatted["formatted"]).alias("turns"))
    found = {r.conv_id: (r.formatted, [tuple(t) for t in r.turns]) for r in read.collect()}
    assert found[1][1] == [("user", "<|end|> <~|end|>"), ("assistant", "b"), ("assistant", "")]
    assert found[1][0].count(chat_format.START) == 2
    assert found[2][1] == [("", "</s>[INST]")] * 2 and "[INST]" not in found[2][0]
    assert found[None][1] == [("user", "")]
    assert chat_format.format_conversations(turns.limit(0)).count() == 0
