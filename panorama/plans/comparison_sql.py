"""Reference SQL for the comparisons of municipalities, written pair by pair as an independent check.

DuckDB dialect over the raw tables, like `reference_sql`.
"""

from __future__ import annotations

from panorama.plans.people_sql import LATEST_KNOWN_ANNUAL_SQL
from panorama.plans.reference_sql import BENEFITS_MONTHLY_SQL, EMPLOYMENT_MONTHLY_SQL, POPULATION_PANEL_SQL

MONTHLY_OUTLIERS_SQL = f"""
WITH b AS ({BENEFITS_MONTHLY_SQL}), e AS ({EMPLOYMENT_MONTHLY_SQL}),
s AS (
    SELECT id_municipio, ano, mes, 'quantidade_beneficiarios' AS serie, quantidade_beneficiarios::DOUBLE AS valor FROM b
    UNION ALL SELECT id_municipio, ano, mes, 'valor_pago', valor_pago::DOUBLE FROM b
    UNION ALL SELECT id_municipio, ano, mes, 'saldo_emprego', saldo_emprego::DOUBLE FROM e
    UNION ALL SELECT id_municipio, ano, mes, 'media_salario_mensal', media_salario_mensal::DOUBLE FROM e),
f AS (SELECT * FROM s WHERE isfinite(valor)),
pairs AS (
    SELECT a.*, z.valor AS antes FROM f a JOIN f z USING (id_municipio, serie)
    WHERE (a.ano - z.ano) * 12 + a.mes - z.mes BETWEEN 1 AND 12),
m AS (
    SELECT id_municipio, ano, mes, serie, ANY_VALUE(valor) AS valor, MEDIAN(antes) AS mediana
    FROM pairs GROUP BY ALL HAVING COUNT(*) = 12),
d AS (
    SELECT m.*, ABS(antes - mediana) AS distancia
    FROM m JOIN pairs p ON (m.id_municipio, m.ano, m.mes, m.serie) = (p.id_municipio, p.ano, p.mes, p.serie))
SELECT id_municipio, ano, mes, serie, valor, mediana FROM d
GROUP BY ALL HAVING ABS(valor - mediana) > 5 * MEDIAN(distancia) + 1e-9 * ABS(mediana)
"""

BENEFIT_INEQUALITY_SQL = f"""
WITH b AS ({BENEFITS_MONTHLY_SQL}),
t AS (
    SELECT ano, populacao AS p,
           COALESCE((SELECT SUM(valor_pago) FROM b WHERE b.id_municipio = n.id_municipio AND b.ano = n.ano
                     AND isfinite(valor_pago)), 0) AS v
    FROM ({POPULATION_PANEL_SQL}) n WHERE populacao > 0 AND ano IN (SELECT ano FROM b)),
whole AS (SELECT ano, COUNT(*) AS municipios, SUM(v) / SUM(p) AS m, SUM(p) AS people FROM t GROUP BY ano),
apart AS (SELECT i.ano, SUM(i.p * j.p * ABS(i.v / i.p - j.v / j.p)) AS total FROM t i JOIN t j USING (ano) GROUP BY i.ano)
SELECT ano, municipios, m AS valor_por_habitante,
       CASE WHEN m > 0 THEN total / (2 * m * people * people) END AS indice_gini
FROM whole JOIN apart USING (ano)
"""

_TRAITS = ("pib_per_capita", "indice_gini", "populacao", "proficiencia_media", "taxa_alfabetizacao")

COMPARABLE_MUNICIPALITIES_SQL = f"""
WITH months(id_municipio, ano, mes, data, pessoas, valor, saldo, salario, pib_per_capita, ano_pib, indice_gini, ano_gini,
            populacao, ano_populacao, taxa, proficiencia_media, ano_proficiencia, taxa_alfabetizacao, ano_alfabetizacao)
     AS ({LATEST_KNOWN_ANNUAL_SQL}),
newest AS (SELECT * FROM months QUALIFY ROW_NUMBER() OVER (PARTITION BY id_municipio ORDER BY ano DESC, mes DESC) = 1),
taken AS (
    SELECT id_municipio, taxa, {', '.join(f'ROUND({c}, 6) AS {c}' for c in _TRAITS)}
    FROM newest WHERE {' AND '.join(f'isfinite({c})' for c in _TRAITS)}),
ranked AS (
    SELECT id_municipio, taxa, {', '.join(
        f'(SELECT COUNT(*) FILTER (o.{c} < t.{c}) + COUNT(*) FILTER (o.{c} = t.{c}) / 2 FROM taken o) AS {c}' for c in _TRAITS)}
    FROM taken t),
pairs AS (
    SELECT a.id_municipio, b.id_municipio AS id_par, {' + '.join(f'ABS(a.{c} - b.{c})' for c in _TRAITS)} AS distancia,
           a.taxa, b.taxa AS taxa_par
    FROM ranked a JOIN ranked b ON a.id_municipio <> b.id_municipio)
SELECT id_municipio, ROW_NUMBER() OVER (PARTITION BY id_municipio ORDER BY distancia, id_par) AS posicao,
       id_par, distancia, taxa, taxa_par
FROM pairs QUALIFY posicao <= 10
"""
