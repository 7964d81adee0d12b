"""DuckDB SQL equivalents of the queries in `genoloom.queries.files`, computed from the tables without file I/O."""

from genoloom.queries.calls_sql import ALL_SAMPLE_GENOTYPES, RECORDS
from genoloom.queries.filtering_sql import LABELLED, NUMERIC_PVALUES, top_variants_ctes

COLUMN_TOTALS = """
select chrom, col_no, snp_id, count(*) as n_samples, count(dosages[col_no + 1]) as n_called,
       coalesce(sum(dosages[col_no + 1]), 0)::bigint as dosage_sum
from matrix_columns join matrix_rows using (chrom) group by chrom, col_no, snp_id"""

TYPED_PVALUES = f"with {NUMERIC_PVALUES} select chrom, nullif(snp_id, '') as snp_id, p_value from numeric_pvalues"

LABELS = f"with {LABELLED} select * from labelled where sample_id <> '' and pop <> ''"

FILE_RECORDS = f"""
with {RECORDS}
select upload_id, file_line, chrom, pos, ref, alt, gt
from (select *, row_number() over (partition by upload_id order by line_no) as file_line from vcf_lines)
join records using (upload_id, line_no) join uploads using (upload_id)
where ends_with(file_name, '.vcf') or ends_with(file_name, '.vcf.gz')"""

FILTERED_GENOTYPES = f"with {top_variants_ctes(100)} select * from combined_cells"

COMMON_VARIANT_MATRICES = f"""
with cells as (
    select upload_id || '_' || sample_no as sample_id, try_cast(chrom as int) as chrom, snp_id, dosage
    from ({ALL_SAMPLE_GENOTYPES}) g
    where g.chrom in (select range::varchar from range(1, 23))
    qualify row_number() over (partition by upload_id, sample_no, snp_id order by line_no desc) = 1
),
kept as (
    select chrom, snp_id, unnest((select list(distinct sample_id) from cells)) as sample_id
    from (
        select chrom, snp_id from cells group by all
        having 100 * count(*) filter (dosage > 0) >= (select count(distinct sample_id) from cells)
    )
)
select k.sample_id, k.chrom, count(*)::int as n_columns,
       string_agg(if(c.snp_id is null, '0', coalesce(dosage::varchar, '')), ',' order by k.snp_id) as cells
from kept k left join cells c on c.sample_id = k.sample_id and c.snp_id = k.snp_id
group by k.sample_id, k.chrom"""
