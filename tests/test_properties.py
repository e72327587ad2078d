"""Properties checked on small random tables against plain-Python answers."""

import math
import os
import tempfile
from collections import defaultdict
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from panorama.functions.expressions import WHITESPACE
from panorama.operators import quality
from panorama.plans.panels import benefits_monthly, beneficiary_payments, union_payments
from panorama.sources.tables import read_stored, replace_table, upsert_table

TEXT = st.one_of(
    st.none(),
    st.sampled_from(["", " ", "\t", "\u3000", "a", " a ", "\u00a0b", "a b"]),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(TEXT, st.one_of(st.none(), st.integers(0, 3))), max_size=25))
def test_missing_is_null_plus_blank(spark, rows):
    df = spark.createDataFrame(rows, "s string, n long")
    nulls = {r.coluna: r.qtd_nulls for r in quality.null_audit(df).collect()}
    blanks = {r.coluna: r.qtd_vazios for r in quality.blank_audit(df).collect()}
    missing = {r.coluna: r.qtd_ausentes for r in quality.missing_audit(df).collect()}
    for column in ("s", "n"):
        assert missing[column] == nulls.get(column, 0) + blanks.get(column, 0)
    expected_blank = sum(1 for s, _ in rows if s is not None and s.strip(WHITESPACE) == "")
    assert blanks.get("s", 0) == expected_blank


PAYMENT = st.tuples(
    st.sampled_from(["0100001", "0100002", None]),
    st.sampled_from(["2020", "2021", None, "x"]),
    st.sampled_from(["11", "12", "13", None]),
    st.sampled_from(["111", " 111", "222", " ", None]),
    st.sampled_from(["n1", "n2", "", None]),
    st.sampled_from(["10", "2.5", "-1", "1,5", None]),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(PAYMENT, max_size=30))
def test_benefits_monthly_matches_brute_force(spark, rows):
    full = [(m, "SP", y, mo, None, None, cpf, nis, v) for m, y, mo, cpf, nis, v in rows]
    schema = ", ".join(
        f"{c} string"
        for c in [
            "id_municipio", "sigla_uf", "ano_referencia", "mes_referencia", "ano_competencia",
            "mes_competencia", "cpf_favorecido", "nis_favorecido", "valor_parcela",
        ]
    )
    df = spark.createDataFrame(full, schema)
    got = {
        (r.id_municipio, r.ano, r.mes): (r.quantidade_beneficiarios, r.valor_pago)
        for r in benefits_monthly(beneficiary_payments(union_payments([df]))).collect()
    }
    people, paid = defaultdict(set), defaultdict(list)
    for m, y, mo, cpf, nis, v in rows:
        cpf = cpf.strip() or None if cpf is not None else None
        nis = nis.strip() or None if nis is not None else None
        who = cpf if cpf is not None else nis
        if m is None or y is None or not y.isdigit() or mo is None or not 1 <= int(mo) <= 12:
            continue
        if who is None:
            continue
        key = (m, int(y), int(mo))
        people[key].add(who)
        if v is not None and "," not in v:
            paid[key].append(float(v))
    expected = {
        k: (len(people[k]), math.fsum(paid[k]) if paid[k] else None) for k in people
    }
    assert got.keys() == expected.keys()
    for k, (n, total) in expected.items():
        assert got[k][0] == n
        assert (got[k][1] is None and total is None) or math.isclose(got[k][1], total)


D = [date(2020, 12, 1), date(2021, 12, 1)]
ROWS = st.dictionaries(
    st.sampled_from(["a", "b", "c", "d"]),
    st.tuples(st.one_of(st.none(), st.integers(0, 9)), st.sampled_from(D)),
    max_size=4,
)


@settings(max_examples=6, deadline=None)
@given(ROWS, ROWS)
def test_upsert_is_a_keyed_merge_and_idempotent(spark, target, source):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    # The partition date follows the key, as an upsert requires.
    date_of = {k: D[ord(k) % 2] for k in "abcd"}
    target_rows = [(k, v, date_of[k]) for k, (v, _) in target.items()]
    source_rows = [(k, v, date_of[k]) for k, (v, _) in source.items()]
    schema = "k string, v long, data_referencia date"
    replace_table(spark.createDataFrame(target_rows, schema), path, cluster_by=["k"])
    src = spark.createDataFrame(source_rows, schema)
    expected = {r[0]: r for r in target_rows}
    expected.update({r[0]: r for r in source_rows})
    for _ in range(2):
        upsert_table(src, path, src.schema, ["k"], cluster_by=["k"])
        got = {tuple(r) for r in read_stored(spark, path, src.schema).collect()}
        assert got == set(expected.values())
