"""DuckDB SQL equivalents of the queries in `genoloom.queries.cohort`, computed on one row per matrix cell."""

from genoloom.queries.filtering_sql import LABELLED, clean_id_sql

CELLS = f"""{LABELLED},
cells as (
    select s.sample_id, l.pop, s.chrom, c.col_no, r.dosage::int as dosage
    from (
        select sample_id, unnest((select list(distinct chrom) from matrix_columns)) as chrom
        from (select distinct sample_id from matrix_rows)
    ) s
    join matrix_columns c on c.chrom = s.chrom
    left join (
        select sample_id, chrom, generate_subscripts(dosages, 1) - 1 as col_no, unnest(dosages) as dosage
        from matrix_rows
    ) r on r.sample_id = s.sample_id and r.chrom = s.chrom and r.col_no = c.col_no
    left join labelled l on l.sample_id = s.sample_id
),
modes as (
    select chrom, col_no, {clean_id_sql("snp_id")} as clean_id,
           count(*) filter (dosage = 0) as n_0, count(*) filter (dosage = 1) as n_1,
           count(*) filter (dosage = 2) as n_2, count(pop) - count(dosage) as n_missing,
           case when count(dosage) > 0 then list_position([n_0, n_1, n_2], greatest(n_0, n_1, n_2)) - 1
           end::int as mode_dosage
    from matrix_columns left join (from cells where pop is not null) using (chrom, col_no)
    group by chrom, col_no, snp_id
)"""

_IMPUTED = f"""{CELLS},
filled as (
    select sample_id, pop, chrom, col_no, clean_id, dosage, coalesce(dosage, mode_dosage) as value
    from cells join modes using (chrom, col_no) where mode_dosage is not null
),
by_pop as (
    select chrom, col_no, clean_id, pop, count(*) as n_samples, count(dosage) as n_called,
           sum(value)::bigint as observed,
           sum(sum(value)) over (partition by chrom, col_no) * count(*) / (select count(*) from labelled)
               as expected
    from filled where pop is not null group by chrom, col_no, clean_id, pop
),
scores as (
    select chrom, col_no, clean_id, total_dosage, case when raw < 1e-6 then 0 else raw end as chi2
    from (
        select chrom, col_no, clean_id, sum(observed)::bigint as total_dosage,
               sum((observed - expected) ^ 2 / nullif(expected, 0) order by pop) as raw
        from by_pop group by all
    )
),
selected as (
    select row_number() over (order by chrom, col_no) - 1 as snp_idx, (snp_idx // 7000 + 1)::int as chunk_no,
           chrom, col_no, clean_id, chi2
    from (from scores order by round(chi2, 6) desc nulls last, chrom desc, col_no desc limit 5000)
),
scalers as (
    select chrom, col_no, (row_number() over (order by chrom, col_no) - 1)::int as column_idx,
           (column_idx // 7000 + 1)::int as chunk_no, avg(value) as fit_mean,
           case when min(value) = max(value) then 1 else stddev_pop(value) end as fit_std
    from filled where pop is not null group by chrom, col_no
)"""

# Compute the F distribution's tail probability as the incomplete beta function I(x; a, b), via a continued fraction.
_ANOVA = f"""{CELLS},
squares as (
    select chrom, col_no, count(*) as n_called, count(distinct pop)::int as n_pops,
           sum((pop_mean - mean) ^ 2) as between_pops, sum((dosage - pop_mean) ^ 2) as within_pops
    from (
        select *, avg(dosage) over (partition by chrom, col_no) as mean,
               avg(dosage) over (partition by chrom, col_no, pop) as pop_mean
        from cells where pop is not null and dosage is not null
    )
    group by chrom, col_no
),
tests as (
    select chrom, col_no, n_pops - 1 as d1, n_called - n_pops as d2, between_pops / d1 / (within_pops / d2) as f,
           d2 / (d2 + d1 * f) > (d2 + 2) / (d1 + d2 + 4) as mirrored,
           if(mirrored, d1 * f, d2) / (d2 + d1 * f) as x, if(mirrored, d1, d2) / 2 as a, if(mirrored, d2, d1) / 2 as b
    from squares where n_pops > 1 and within_pops > 0
),
tails as (
    select chrom, col_no, f,
           list_reduce(
               [1::double] || [
                   x * if(k % 2 = 0, k // 2 * (b - k // 2), -(a + k // 2) * (a + b + k // 2)) / (a + k - 1) / (a + k)
                   for k in range(600, 0, -1)
               ],
               lambda rest, term: 1 + term / rest
           ) as fraction,
           if(x = 0, 0, exp(a * ln(x) + b * ln(1 - x) + lgamma(a + b) - lgamma(a) - lgamma(b)) / a / fraction) as beta,
           if(mirrored, 1 - beta, beta) as p
    from tests
),
anova as (
    select chrom, col_no, snp_id, coalesce(n_called, 0) as n_called, coalesce(n_pops, 0) as n_pops,
           if(f < 1e-9, 0, f) as f_stat, case when f < 1e-9 then 1 when p < 1e-300 then 0 else p end as p_value
    from matrix_columns left join squares using (chrom, col_no) left join tails using (chrom, col_no)
)"""

MATRIX_SHAPE = f"""
with {CELLS}
select chrom, (select count(*) from matrix_rows where chrom = c.chrom) as n_samples, count(*) as n_columns,
       (
           select count(*) from cells semi join matrix_rows using (sample_id, chrom)
           where chrom = c.chrom and dosage is null
       ) as n_missing,
       list(snp_id order by col_no)[:5] as first_ids
from matrix_columns c group by chrom
union all
select 0, (select count(distinct sample_id) from matrix_rows), count(*),
       (select count(*) from cells where dosage is null), coalesce(list(snp_id order by chrom, col_no)[:5], [])
from matrix_columns"""

SAMPLE_COVERAGE = f"""
with {CELLS}
select sample_id, count(distinct r.chrom)::int as n_chroms,
       list_sort(coalesce(list(distinct cells.chrom) filter (r.chrom is null), [])) as absent_chroms,
       count(*) - count(dosage) as n_missing, count(dosage) / count(*) as call_rate
from cells left join (select sample_id, chrom from matrix_rows) r using (sample_id, chrom)
group by sample_id"""

RECONCILED_SAMPLES = """
select sample_id,
       case when m.sample_id is null then 'not_genotyped' when p.sample_id is null then 'not_in_panel'
            when pop is null then 'no_label' else 'labelled' end as status,
       pop
from (select distinct sample_id from matrix_rows) m
full join (select distinct sample_id, pop from sample_panel) p using (sample_id)"""

CLASS_WEIGHTS = f"""
with {LABELLED},
sizes as (select pop, count(*) as m, sum(count(*)) over () as n, (n + 3) // 4 as t from labelled group by pop),
held_out as (
    select *, t * m // n
           + (row_number() over (order by t * m % n desc, pop) <= t - sum(t * m // n) over ())::int as places
    from sizes
)
select pop, (m - places)::bigint as n_train, places::bigint as n_test,
       (n - t) / (count(*) over () * (m - places)) as weight
from held_out where m > places"""

VARIANT_MODES = f"with {CELLS} select * from modes"

IMPUTED_MATRIX = f"""
with {_IMPUTED}
select sample_id, pop, count(*) - count(dosage) as n_filled, string_agg(value, ',' order by chrom, col_no) as cells
from filled where pop is not null group by sample_id, pop"""

POPULATION_DOSAGES = f"with {_IMPUTED} select * exclude (clean_id) from by_pop"

CHI2_SCORES = f"with {_IMPUTED} select * from scores"

BEST_VARIANTS = f"with {_IMPUTED} select * from selected"

SELECTION_CHANGES = f"""
with {_IMPUTED}
select clean_id,
       case when old_idx is null then 'added' when new_idx is null then 'dropped' else 'kept' end as status,
       old_idx, new_idx
from (select {clean_id_sql("snp_id")} as clean_id, min(snp_idx) as old_idx from model_variants group by all)
full join (select clean_id, min(snp_idx) as new_idx from selected group by all) using (clean_id)"""

SCALERS = f"with {_IMPUTED} select * from scalers"

STANDARDIZED_SAMPLES = f"""
with {_IMPUTED}
select sample_id, chunk_no, pop is not null as in_fit, list((value - fit_mean) / fit_std order by column_idx) as z
from filled join scalers using (chrom, col_no) group by all"""

ANOVA = f"with {_ANOVA} select * from anova"

STRONGEST_ASSOCIATIONS = f"""
with {_ANOVA}
select chrom,
       (row_number() over (
           partition by chrom order by printf('%.5e', p_value)::double, printf('%.5e', f_stat)::double desc, col_no
       ))::int as p_rank,
       col_no, snp_id, f_stat, p_value
from anova where chrom between 1 and 22 and p_value is not null qualify p_rank <= 100"""
