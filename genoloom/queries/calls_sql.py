"""DuckDB SQL equivalents of the queries in `genoloom.queries.calls`."""

from genoloom.queries.filtering_sql import clean_id_sql


def _split_fields_sql(line: str) -> str:
    return f"string_split(trim({line}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), chr(9))"


def dosage_sql(gt: str, default: str = "-1") -> str:
    """Return a SQL expression that maps a genotype to its dosage, or to `default` if it is unrecognized."""
    return f"case {gt} when '0/0' then 0 when '0/1' then 1 when '1/0' then 1 when '1/1' then 2 else {default} end"


RECORDS = f"""
records as (
    select upload_id, line_no, f, replace(f[1], 'chr', '') as chrom, f[2] as pos, f[4] as ref, f[5] as alt,
           string_split(f[10], ':')[list_position(string_split(f[9], ':'), 'GT')] as gt
    from (select *, {_split_fields_sql("line_text")} as f from vcf_lines where not starts_with(line_text, '#'))
    where len(f) >= 10
),
alleles as (
    select * exclude (f), unnest(string_split(alt, ',')) as allele,
           generate_subscripts(string_split(alt, ','), 1)::int as allele_no
    from records
)"""

CALLS = f"""{RECORDS},
listed as (select *, {clean_id_sql("snp_id")} as clean_id from model_variants),
sites as (
    select snp_idx, clean_id, replace(p[1], 'chr', '') as chrom, p[2] as pos, p[3] as ref, p[4] as allele
    from (select *, string_split(clean_id, ':') as p from listed) where len(p) = 4
),
hits as (
    select * from alleles join sites using (chrom, pos, ref, allele)
    qualify row_number() over (partition by upload_id, line_no order by allele_no, snp_idx) = 1
),
calls as (
    select upload_id, line_no, allele_no, snp_idx, clean_id, gt, {dosage_sql("gt")} as code
    from hits where gt is not null
),
substring_calls as (
    select upload_id, line_no, gt, code, exact_idx, listed.snp_idx, listed.clean_id
    from (
        select snp_idx as exact_idx, (
            select min(l.snp_idx) from listed l
            where contains(l.clean_id, s.chrom || ':' || s.pos) and contains(l.clean_id, s.ref || ':' || s.allele)
        ) as named_idx
        from sites s
    )
    join calls on calls.snp_idx = exact_idx join listed on listed.snp_idx = named_idx
)"""


def upload_values_ctes(calls_table: str = "calls") -> str:
    """Build the CTEs `gate` (upload validation) and `upload_values` (gt and value per accepted upload and variant)."""
    return f"""{CALLS},
gate as (
    select upload_id, 'user_' || job_id[:8] as sample_id,
           coalesce(ends_with(file_name, '.vcf') or ends_with(file_name, '.vcf.gz'), false) as right_type,
           if(right_type, count(snp_idx), null) as matched_lines,
           if(right_type, count(distinct snp_idx), null) as distinct_variants,
           case when not right_type then 'bad_file_type' when count(snp_idx) < 800 then 'too_few_calls'
                else 'accepted' end as status
    from uploads left join {calls_table} using (upload_id) group by upload_id, job_id, file_name
),
upload_values as (
    select upload_id, sample_id, snp_idx, gt, coalesce(code, 0) as value
    from (select *, unnest((select list(snp_idx) from listed)) as snp_idx from gate where status = 'accepted')
    join listed using (snp_idx)
    left join (
        select upload_id, clean_id, arg_max(gt, line_no) as gt, arg_max(code, line_no) as code
        from {calls_table} group by all
    ) using (upload_id, clean_id)
)"""


def model_inputs_cte(values_sql: str) -> str:
    """Build the `inputs` CTE (id, feature_idx, feature_name, feature_value) from a query of id, snp_idx and value."""
    return f"""
variant_values as ({values_sql}),
features as (
    select id, 'PC' || j || '_Chr' || chunk_no as feature_name,
           sum((value - mean_dosage) / std_dosage * loading) as feature_value
    from variant_values join (
        select * exclude (loadings), unnest(loadings) as loading, generate_subscripts(loadings, 1) as j
        from model_variants
    ) using (snp_idx)
    group by id, j, chunk_no
),
inputs as materialized (
    select id, feature_idx, feature_name, coalesce(feature_value, 0) as feature_value
    from (
        select id, unnest((select list(feature_idx) from model_columns)) as feature_idx
        from (select distinct id from variant_values)
    )
    join model_columns using (feature_idx) left join features using (id, feature_name)
)"""


ALT_ALLELES = f"""
with {RECORDS}
select upload_id, line_no, allele_no, len(string_split(alt, ','))::int as n_alleles,
       concat_ws(':', chrom, pos, ref, allele) as snp_id
from alleles"""

GENOTYPE_SPELLINGS = f"""
with {RECORDS}
select upload_id, gt, {dosage_sql("gt")} as code, count(*) as n_records from records where gt is not null group by all"""

ALL_SAMPLE_GENOTYPES = f"""
with {RECORDS},
headers as (
    select upload_id, {_split_fields_sql("arg_min(line_text, line_no)")} as sample_names
    from vcf_lines where starts_with(line_text, '#CHROM') group by upload_id
),
sample_fields as (
    select * exclude (gt),
           replace(string_split(f[9 + sample_no], ':')[list_position(string_split(f[9], ':'), 'GT')], '|', '/') as gt
    from (select *, generate_subscripts(f[10:], 1)::int as sample_no from records)
)
select upload_id, line_no, sample_no, sample_names[9 + sample_no] as sample_name, chrom,
       concat_ws(':', chrom, pos, ref, alt) as snp_id, {dosage_sql("gt", "null")} as dosage
from sample_fields left join headers using (upload_id)"""

POSITION_LOOKUP = f"""
with {CALLS}
select chrom, pos, list_sort(list(distinct ref || ':' || allele)) as allele_pairs, count(*) as n_variants,
       min(snp_idx) as first_idx
from sites group by chrom, pos"""

LINE_AUDIT = f"""
with {CALLS},
outcomes as (
    select upload_id,
           case when starts_with(line_text, '#') then 1
                when r.line_no is null then 2
                when not exists (from sites s where s.chrom = r.chrom and s.pos = r.pos) then 3
                when h.line_no is null then 4
                when r.gt is null then 5
                else 6 end as outcome
    from vcf_lines left join records r using (upload_id, line_no) left join hits h using (upload_id, line_no)
)
select upload_id, count(*) as n_lines, count(*) filter (outcome = 1) as n_header,
       count(*) filter (outcome = 2) as n_short, count(*) filter (outcome = 3) as n_other_position,
       count(*) filter (outcome = 4) as n_other_alleles, count(*) filter (outcome = 5) as n_no_gt,
       count(*) filter (outcome = 6) as n_matched
from outcomes group by upload_id"""

MATCHED_CALLS = f"with {CALLS} select * from calls"

CALLS_NAMED_BY_SUBSTRING = f"""
with {CALLS}
select upload_id, line_no, exact_idx, snp_idx as named_idx, clean_id as named_id, snp_idx <> exact_idx as misnamed
from substring_calls"""

LAST_CALLS = f"""
with {CALLS}
select upload_id, snp_idx, max(calls.line_no) as line_no, arg_max(calls.code, calls.line_no) as code,
       count(*) as n_calls, count(distinct calls.code) > 1 as conflicting
from calls group by upload_id, snp_idx"""

MISMATCHED_SITES = f"""
with {CALLS}
select chrom, pos, ref, alt, count(*) as n_records, count(distinct upload_id) as n_uploads,
       exists (
           from sites s
           where s.chrom = r.chrom and s.pos = r.pos and s.allele = r.ref
             and list_contains(string_split(r.alt, ','), s.ref)
       ) as swapped
from records r semi join sites using (chrom, pos) anti join hits using (upload_id, line_no)
group by chrom, pos, ref, alt"""

GATE_VERDICTS = f"with {upload_values_ctes()} select upload_id, status, matched_lines, distinct_variants from gate"

ALIGNED_VECTORS = f"""
with {upload_values_ctes()}
select upload_id, sample_id, (count(*) - count(gt))::int as n_uncalled, list(value order by snp_idx) as codes
from upload_values group by all"""

UPLOAD_FEATURES = f"""
with {upload_values_ctes()}, {model_inputs_cte("select upload_id as id, snp_idx, value from upload_values")}
select id as upload_id, feature_idx, feature_name, feature_value from inputs"""

VARIANT_COVERAGE = f"""
with {upload_values_ctes()}
select snp_idx, clean_id, count(gt) filter (value = 0) as n_0, count(gt) filter (value = 1) as n_1,
       count(gt) filter (value = 2) as n_2, count(gt) filter (value = -1) as n_unreadable,
       count(upload_id) - count(gt) as n_uncalled, (n_0 + n_1 + n_2) / nullif(count(upload_id), 0) as usable_rate
from listed left join upload_values using (snp_idx) group by snp_idx, clean_id"""
