"""DuckDB SQL equivalents of the queries in `genoloom.queries.filtering`."""

NUMERIC_PVALUES = r"""
numeric_pvalues as (
    select chrom, snp_id, try_cast(trim(p_value, ' ') as double) as p_value
    from variant_pvalues
    where regexp_full_match(
        lower(trim(variant_pvalues.p_value, ' ')),
        '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)')
)"""


def clean_id_sql(snp_id: str) -> str:
    """Return a SQL expression that strips surrounding quotes and spaces from a variant id."""
    return f"""trim({snp_id}, '''" ')"""


def top_variants_ctes(n: int, chrom_predicate: str = "between 1 and 22") -> str:
    """Build the CTEs `top_rows`, `combined` (selected columns) and `combined_cells` for `n` variants per chromosome."""
    return f"""{NUMERIC_PVALUES},
top_rows as (
    select chrom, (row_number() over (partition by chrom order by p_value, snp_id nulls last))::int as p_rank,
           snp_id, p_value
    from numeric_pvalues where chrom {chrom_predicate} qualify p_rank <= {n}
),
combined as (
    select (row_number() over (order by chrom, p_rank) - 1)::int as column_idx, chrom, p_rank,
           min(col_no) as col_no, snp_id
    from top_rows join matrix_columns using (chrom, snp_id) group by chrom, p_rank, snp_id
),
combined_cells as (
    select s.sample_id, c.column_idx, c.chrom, c.snp_id, r.dosages[c.col_no + 1]::int as dosage
    from (
        select sample_id, unnest((select list(distinct chrom) from combined)) as chrom
        from (select distinct sample_id from matrix_rows where chrom in (select chrom from combined))
    ) s
    join combined c on c.chrom = s.chrom
    left join matrix_rows r on r.sample_id = s.sample_id and r.chrom = s.chrom
)"""


LABELLED = """
labelled as (
    select distinct sample_id, pop from sample_panel
    where pop is not null and sample_id in (select sample_id from matrix_rows)
)"""

_WIDE_LINES = """
select sample_id, count(*)::int as n_columns,
       string_agg(coalesce(dosage::varchar, ''), ',' order by column_idx) as cells
from combined_cells group by sample_id"""

ONE_CHROMOSOME_MATRIX = f"with {top_variants_ctes(100, '= 1')} {_WIDE_LINES}"

COMBINED_MATRIX = f"with {top_variants_ctes(7000)} {_WIDE_LINES}"

TOP_VARIANTS = f"with {top_variants_ctes(7000)} select * from top_rows"

COMBINED_COLUMNS = f"with {top_variants_ctes(7000)} select * from combined"

ABSENT_VARIANTS = f"""
with {top_variants_ctes(500)}
select chrom, p_rank, snp_id,
       exists (
           from matrix_columns c where c.chrom = t.chrom and {clean_id_sql("c.snp_id")} = {clean_id_sql("t.snp_id")}
       ) as found_when_clean
from top_rows t
where chrom in (select chrom from matrix_columns)
  and not exists (from matrix_columns c where c.chrom = t.chrom and c.snp_id = t.snp_id)"""

REPEATED_IDS = f"""
with {top_variants_ctes(7000)}
select snp_id, count(*) as n_columns, count(distinct chrom) as n_chroms,
       list(column_idx order by column_idx)[2] as first_repeat_idx
from combined group by snp_id having count(*) > 1"""

RUN_REPORT = f"""
with {top_variants_ctes(7000)},
tallies as (
    select a.chrom::int as chrom,
           (select count(*) from variant_pvalues where chrom = a.chrom) as n_pvalues,
           (select count(*) from numeric_pvalues where chrom = a.chrom) as n_numeric,
           (select count(*) from top_rows where chrom = a.chrom) as n_top,
           (select count(*) from combined where chrom = a.chrom) as n_kept,
           (select count(*) from matrix_rows where chrom = a.chrom) as n_samples
    from range(1, 23) a(chrom)
)
select chrom,
       case when chrom not in (select chrom from matrix_columns) then 'no_matrix'
            when n_pvalues = 0 then 'no_pvalues'
            when n_top = 0 then 'no_numeric_pvalues'
            when n_kept = 0 then 'no_overlap'
            else 'ok' end as status,
       n_pvalues, n_pvalues - n_numeric as n_dropped, n_top, n_kept, n_top - n_kept as n_absent, n_samples
from tallies"""

DOSAGE_BY_POPULATION = f"""
with {top_variants_ctes(100)}, {LABELLED},
chosen_cells as (
    select s.sample_id, s.pop, c.chrom, c.col_no, r.dosages[c.col_no + 1] as dosage
    from (select *, unnest((select list(distinct chrom) from combined)) as chrom from labelled) s
    join (select distinct chrom, col_no from combined) c on c.chrom = s.chrom
    left join matrix_rows r on r.sample_id = s.sample_id and r.chrom = s.chrom
)
select pop, chrom, count(distinct sample_id) as n_samples, count(distinct col_no) as n_variants,
       count(dosage) as n_called, coalesce(sum(dosage), 0)::bigint as dosage_sum, avg(dosage) as mean_dosage
from chosen_cells group by pop, chrom"""

ID_SPELLINGS = f"""
with ids as (
    select snp_id, {clean_id_sql("snp_id")} as clean_id, string_split(clean_id, ':') as pieces,
           case when len(pieces) = 4 then pieces end as site, count(*) as n_rows
    from (
        select snp_id from variant_pvalues
        union all select snp_id from matrix_columns
        union all select snp_id from model_variants
    )
    where snp_id is not null group by snp_id
)
select snp_id, clean_id, replace(site[1], 'chr', '') as chrom, site[2] as pos, site[3] as ref, site[4] as alt,
       n_rows
from ids"""

CHROMOSOME_WARNINGS = f"""
with {top_variants_ctes(7000)},
counted as (
    select chrom, (select count(*) from numeric_pvalues n where n.chrom = c.chrom) as n_numeric
    from (select chrom from matrix_columns intersect select chrom from variant_pvalues) c where chrom between 1 and 22
)
select chrom, 'fewer_than_n' as warning, n_numeric, null::varchar[] as top_ids, null::varchar[] as matrix_ids
from counted where n_numeric < 7000
union all
select chrom, 'no_overlap', n_numeric,
       (select list(snp_id order by p_rank)[:5] from top_rows t where t.chrom = counted.chrom),
       (select list(snp_id order by col_no)[:5] from matrix_columns m where m.chrom = counted.chrom)
from counted where n_numeric > 0 and chrom not in (select chrom from combined)"""
