"""Reference SQL for the reports on people and on yearly figures, as an independent check.

DuckDB dialect over the raw tables, like `reference_sql`.
"""

from __future__ import annotations

from panorama.plans.reference_sql import (
    _TEXT_PAYMENTS,
    BENEFITS_MONTHLY_SQL,
    ECONOMY_ANNUAL_SQL,
    EDUCATION_ANNUAL_SQL,
    EMPLOYMENT_MONTHLY_SQL,
    POPULATION_PANEL_SQL,
    _typed_payments,
)

_SOCIAL = "regexp_full_match(nis_favorecido, '[0-9]{11}')"

# Valid payment rows with their register and person.
PERSON_PAYMENTS_SQL = f"""
WITH u AS (
    SELECT 'payments_old' AS registro, * FROM ({_TEXT_PAYMENTS})
    UNION ALL SELECT 'payments_new', * FROM ({_typed_payments('payments_new')})
    UNION ALL SELECT 'payments_bpc', * FROM ({_typed_payments('payments_bpc')})),
valid AS (
    SELECT * FROM u WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND mes BETWEEN 1 AND 12
      AND COALESCE(cpf_favorecido, nis_favorecido) IS NOT NULL),
known AS (
    SELECT id_municipio, cpf_favorecido, MIN(nis_favorecido) AS nis FROM valid
    WHERE {_SOCIAL} AND cpf_favorecido IS NOT NULL
    GROUP BY ALL HAVING COUNT(DISTINCT nis_favorecido) = 1)
SELECT registro, v.id_municipio, ano, mes, valor_parcela AS valor_pago,
       CASE WHEN {_SOCIAL} THEN nis_favorecido
            ELSE COALESCE(k.nis, v.cpf_favorecido, nis_favorecido) END AS pessoa_id
FROM valid v LEFT JOIN known k ON k.id_municipio = v.id_municipio AND k.cpf_favorecido = v.cpf_favorecido
"""

BENEFICIARY_IDENTITY_SQL = f"""
SELECT id_municipio, pessoa_id, COUNT(*) AS pagamentos, COUNT(DISTINCT ano * 12 + mes) AS meses,
       SUM(valor_pago) AS valor_pago
FROM ({PERSON_PAYMENTS_SQL}) GROUP BY ALL
"""

BENEFIT_SPELLS_SQL = f"""
WITH p AS ({PERSON_PAYMENTS_SQL}),
m AS (SELECT id_municipio, pessoa_id, ano * 12 + mes - 1 AS n, SUM(valor_pago) AS v FROM p GROUP BY ALL),
g AS (SELECT *, n - ROW_NUMBER() OVER (PARTITION BY id_municipio, pessoa_id ORDER BY n) AS run FROM m)
SELECT id_municipio, pessoa_id, MIN(n) // 12 AS ano, MIN(n) % 12 + 1 AS mes, COUNT(*) AS meses,
       SUM(v) AS valor_pago, MAX(n) = (SELECT MAX(n) FROM m) AS em_aberto
FROM g GROUP BY id_municipio, pessoa_id, run
"""

# People as they count beyond one municipality.
_PEOPLE = f"""
SELECT *, CASE WHEN regexp_full_match(pessoa_id, '[0-9]{{11}}') THEN pessoa_id
               ELSE id_municipio || ' ' || pessoa_id END AS pessoa
FROM ({PERSON_PAYMENTS_SQL})
"""

REGION_TOTALS_SQL = " UNION ALL ".join(
    f"""SELECT '{level}' AS nivel, {entity} AS entidade, ano, mes, COUNT(DISTINCT pessoa) AS pessoas,
        SUM(valor_pago) AS valor_pago FROM ({_PEOPLE}) GROUP BY ALL"""
    for level, entity in {"municipio": "id_municipio", "uf": "substr(id_municipio, 1, 2)", "pais": "'pais'"}.items()
)

PROGRAMME_TRANSITIONS_SQL = f"""
WITH s AS (
    SELECT pessoa, ano * 12 + mes - 1 AS n, string_agg(DISTINCT registro, '+' ORDER BY registro) AS p
    FROM ({_PEOPLE}) GROUP BY ALL),
m AS (SELECT DISTINCT n FROM s WHERE n + 1 IN (SELECT n FROM s)),
t AS (
    SELECT COALESCE(a.n, b.n - 1) AS n, COALESCE(a.p, 'nenhum') AS de, COALESCE(b.p, 'nenhum') AS para
    FROM s a FULL JOIN s b ON a.pessoa = b.pessoa AND a.n + 1 = b.n)
SELECT n // 12 AS ano, n % 12 + 1 AS mes, de, para, COUNT(*) AS pessoas
FROM t WHERE n IN (SELECT n FROM m) GROUP BY ALL
"""

# Exact counts behind the estimates of people reached within twelve months.
PEOPLE_WITHIN_A_YEAR_SQL = f"""
WITH p AS (SELECT DISTINCT id_municipio, pessoa_id, ano * 12 + mes AS n FROM ({PERSON_PAYMENTS_SQL})),
b AS (SELECT DISTINCT id_municipio, n FROM p)
SELECT b.id_municipio, (b.n - 1) // 12 AS ano, (b.n - 1) % 12 + 1 AS mes, COUNT(DISTINCT p.pessoa_id) AS pessoas
FROM b JOIN p ON p.id_municipio = b.id_municipio AND p.n BETWEEN b.n - 11 AND b.n GROUP BY ALL
"""


def _newest(measure: str, source: str) -> str:
    """The value and year of the newest figure not after the month's year."""
    return f"""LEFT JOIN LATERAL (
        SELECT x.{measure} AS valor, x.ano FROM ({source}) x
        WHERE x.id_municipio = b.id_municipio AND x.ano <= b.ano AND x.{measure} IS NOT NULL
        ORDER BY x.ano DESC LIMIT 1) {measure} ON true"""


LATEST_KNOWN_ANNUAL_SQL = f"""
WITH economy AS ({ECONOMY_ANNUAL_SQL}), education AS ({EDUCATION_ANNUAL_SQL}),
people AS (SELECT id_municipio, ano, NULLIF(populacao, 0) AS populacao FROM ({POPULATION_PANEL_SQL})),
b AS (SELECT * FROM ({BENEFITS_MONTHLY_SQL}) JOIN ({EMPLOYMENT_MONTHLY_SQL}) USING (id_municipio, ano, mes))
SELECT b.id_municipio, b.ano, b.mes, make_date(b.ano, b.mes, 1) AS data_referencia,
       b.quantidade_beneficiarios, b.valor_pago, b.saldo_emprego, b.media_salario_mensal,
       pib_per_capita.valor, pib_per_capita.ano, indice_gini.valor, indice_gini.ano,
       populacao.valor, populacao.ano, b.quantidade_beneficiarios * 1000.0 / populacao.valor,
       proficiencia_media.valor, proficiencia_media.ano, taxa_alfabetizacao.valor, taxa_alfabetizacao.ano
FROM b {_newest('pib_per_capita', 'SELECT * FROM economy')}
{_newest('indice_gini', 'SELECT * FROM economy')}
{_newest('populacao', 'SELECT * FROM people')}
{_newest('proficiencia_media', 'SELECT * FROM education')}
{_newest('taxa_alfabetizacao', 'SELECT * FROM education')}
"""

INTERPOLATED_POPULATION_SQL = f"""
WITH p AS (SELECT id_municipio, ano, NULLIF(populacao, 0) AS v FROM ({POPULATION_PANEL_SQL})),
grid AS (SELECT * FROM (SELECT DISTINCT id_municipio FROM p), (SELECT DISTINCT ano FROM p)),
near AS (
    SELECT g.id_municipio, g.ano, MAX(a.ano) FILTER (a.ano <= g.ano) AS x, MIN(a.ano) FILTER (a.ano >= g.ano) AS y
    FROM grid g LEFT JOIN p a ON a.id_municipio = g.id_municipio AND a.v IS NOT NULL GROUP BY ALL)
SELECT n.id_municipio, n.ano,
       CASE WHEN x = y THEN a.v ELSE a.v + (b.v - a.v) * (n.ano - x) / (y - x) END AS populacao,
       COALESCE(x <> y, false) AS estimada
FROM near n LEFT JOIN p a ON a.id_municipio = n.id_municipio AND a.ano = x
LEFT JOIN p b ON b.id_municipio = n.id_municipio AND b.ano = y
"""
