"""Url templates worked out by hand."""

from accesslens.operators.templates import url_templates


def test_templates_by_hand(spark):
    # Urls made up for the test.
    urls = [f"/story/{n}/" for n in range(12)] + [f"/user/{n}/photos" for n in range(6)] + [f"/team/{n}/photos" for n in range(6)]
    urls += ["/story/3/?page=2", "/story/3/?page=3", "", "/", "?q=/a/b", "/story", "plain", None, "/story/3/"]
    got = {r.url: r.template for r in url_templates(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert len(got) == len(set(urls)) - 1
    # Fewer than ten paths share 'user' or 'team', but together their third segment is common.
    assert {got[f"/user/{n}/photos"] for n in range(6)} | {got["/team/0/photos"]} == {"/{}/{}/photos"}
    assert {got[u] for u in urls if u and u.startswith("/story/")} == {"/story/{}/"}
    assert [got[u] for u in ("", "/", "?q=/a/b", "/story", "plain")] == ["", "/", "", "/story", "{}"]
    assert url_templates(spark.createDataFrame([], "url string")).count() == 0
