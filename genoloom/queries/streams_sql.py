"""DuckDB SQL for the results of `genoloom.queries.streams` once all input has been processed."""

from genoloom.queries.calls_sql import CALLS, LAST_CALLS
from genoloom.queries.filtering_sql import LABELLED, top_variants_ctes

CURRENT_CALLS = f"select upload_id, snp_idx, line_no, code from ({LAST_CALLS})"

EVIDENCE_COUNTS = f"""
with {CALLS}
select upload_id, count(*) as n_lines, count(records.line_no) as n_records, count(calls.line_no) as matched_lines,
       matched_lines >= 800 as enough
from vcf_lines left join records using (upload_id, line_no) left join calls using (upload_id, line_no)
group by upload_id"""

DAILY_INTAKE = """
select make_timestamp(epoch_us(received_at))::date as received_day,
       case when coalesce(file_name, '') = '' then 'no_file' when ends_with(file_name, '.vcf') then 'vcf'
            when ends_with(file_name, '.vcf.gz') then 'vcf_gz' else 'other' end as file_kind,
       count(*) as n_uploads
from uploads group by all"""

CURRENT_TOP_VARIANTS = f"with {top_variants_ctes(500)} select * from top_rows"

VARIANT_STATISTICS = f"""
with {LABELLED},
called as (
    select *, count(*) over (partition by chrom, col_no, dosage) as n_alike
    from (
        select chrom, (generate_subscripts(dosages, 1) - 1)::int as col_no, unnest(dosages)::int as dosage
        from matrix_rows join labelled using (sample_id)
    )
    where dosage is not null
)
select chrom, col_no, count(*) as n_called, first(dosage order by n_alike desc, dosage) as mode_dosage,
       avg(dosage) as called_mean, if(min(dosage) = max(dosage), 1, stddev_pop(dosage)) as called_std
from called group by chrom, col_no"""
