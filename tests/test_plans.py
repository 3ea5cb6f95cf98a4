"""Physical-plan properties: filters and column pruning reach the Parquet
scan, native jobs stay free of Python evaluation, and de-duplication of
identical copies is a hash aggregate."""

from quarry.plans import connections as conn
from quarry.plans import feed, installs, recommender, text


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_scan_pushdown_and_pruning(spark, sf001, capsys):
    plan = _plan(conn.conn_vector_assemble(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(duration)" in plan
    read = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema")][0]
    assert "label" not in read and "protocol_type" not in read and "captured_at" not in read


def test_native_jobs_have_no_python(spark, sf001, capsys):
    for df in (conn.conn_standard_scale(spark, sf001), conn.conn_normalize(spark, sf001),
               installs.app_install_rate(spark, sf001)):
        plan = _plan(df, capsys)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_copies_removed_by_hash_aggregate(spark, sf001, capsys):
    plan = _plan(feed.feed_decode_dedup(spark, sf001), capsys)
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    plan = _plan(installs.app_install_rate(spark, sf001), capsys)
    read = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema") and "listed_at" in ln][0]
    assert "designer" not in read and "comment_num" not in read


def test_terms_of_bios_are_not_broadcast(spark, sf001, capsys):
    assert "Broadcast" not in _plan(text.bio_tfidf(spark, sf001), capsys)


def test_training_lines_are_made_once(spark, sf001, capsys):
    plan = _plan(recommender.recommender_training_lines(spark, sf001), capsys)
    assert "Exchange" not in plan and "app_samples" not in plan


def _matches_inside_lambdas(expression, inside=False) -> int:
    inside = inside or expression.nodeName() == "LambdaFunction"
    children = expression.children()
    found = sum(_matches_inside_lambdas(children.apply(i), inside) for i in range(children.size()))
    return found + (inside and expression.nodeName() == "RegExpExtract")
