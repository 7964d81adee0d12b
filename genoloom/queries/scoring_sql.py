"""DuckDB SQL equivalents of `genoloom.queries.scoring`, using a recursive CTE for tree traversal."""

from genoloom.queries.calls_sql import dosage_sql, model_inputs_cte, upload_values_ctes
from genoloom.queries.cohort_sql import CELLS
from genoloom.queries.filtering_sql import clean_id_sql


def _votes_cte(values_sql: str) -> str:
    """Build the `votes` CTE (id, pop, category, percentage, percentage_str, place) from (id, snp_idx, value) rows."""
    return f"""{model_inputs_cte(values_sql)},
walk as (
    select id, tree_no, node_id
    from (select distinct id from variant_values),
         (select tree_no, min(node_id) as node_id from model_nodes where is_root group by tree_no)
    union
    select walk.id, tree_no, case when feature_value <= threshold then left_id else right_id end
    from walk join model_nodes n using (tree_no, node_id)
    left join inputs on inputs.id = walk.id and inputs.feature_idx = n.feature_idx
    where leaf_probs is null and (threshold is null or feature_value is not null)
),
leaves as (
    select * from (select tree_no, node_id, unnest(leaf_probs, recursive := true) from model_nodes)
    where pop is not null
),
reached as (select id, pop, sum(prob) as total from walk join leaves using (tree_no, node_id) group by all),
classes as (select distinct pop, coalesce(display_name, pop) as category from leaves left join populations using (pop)),
probabilities as (
    select id, pop, category, coalesce(total, 0) / (select count(distinct tree_no) from model_nodes) as probability
    from (select id, unnest((select list(pop) from classes)) as pop from (select distinct id from variant_values))
    join classes using (pop)
    left join reached using (id, pop)
),
votes as (
    select *, 100 * probability as percentage, printf('%.2f%%', percentage) as percentage_str,
           (row_number() over (partition by id order by round(probability, 9) desc, pop))::int as place
    from probabilities
)"""


_DEFAULT_VALUES = "select upload_id as id, snp_idx, value from upload_values"
_UPLOAD_VOTES = f"{upload_values_ctes()}, {_votes_cte(_DEFAULT_VALUES)}"

_FIRST_COLUMNS = f"""{CELLS},
first_columns as (
    select snp_idx, chrom, col_no, modes.mode_dosage
    from model_variants left join modes on clean_id = {clean_id_sql("snp_id")}
    qualify row_number() over (partition by snp_idx order by chrom, col_no) = 1
)"""

_COHORT_VALUES = """
    select sample_id as id, snp_idx, coalesce(dosage, 0) as value
    from (
        select sample_id, unnest((select list(snp_idx) from model_variants)) as snp_idx
        from (select distinct sample_id from matrix_rows)
    )
    join first_columns using (snp_idx) left join cells using (sample_id, chrom, col_no)"""

_COHORT_PREDICTIONS = f"""{_FIRST_COLUMNS}, {_votes_cte(_COHORT_VALUES)},
predictions as (
    select id as sample_id, labelled.pop, votes.pop as predicted_pop, percentage as predicted_pct
    from votes left join labelled on labelled.sample_id = id where place = 1
)"""

_OUTCOMES = """
select upload_id, sample_id, if(status = 'accepted', 'scored', status) as status, matched_lines,
       pop as dominant_pop, category as dominant_name, percentage as dominant_pct
from gate left join votes on id = upload_id and place = 1"""


def _comparison_sql(other_value_sql: str) -> str:
    union_sql = """
    select {upload_id: upload_id, other: false} as id, snp_idx, value from recoded
    union all select {upload_id: upload_id, other: true}, snp_idx, other_value from recoded"""
    return f"""
with recursive {upload_values_ctes()}, {_FIRST_COLUMNS},
recoded as (
    select upload_id, snp_idx, value, {other_value_sql} as other_value
    from upload_values join first_columns using (snp_idx)
),
{_votes_cte(union_sql)}
select upload_id, n_changed, v.pop as dominant_pop, v.percentage as dominant_pct, d.pop as default_pop
from (select upload_id, (count(*) filter (value <> other_value))::int as n_changed from recoded group by all)
join votes v on v.id.upload_id = upload_id and v.id.other and v.place = 1
join votes d on d.id.upload_id = upload_id and not d.id.other and d.place = 1"""


UPLOAD_OUTCOMES = f"with recursive {_UPLOAD_VOTES} {_OUTCOMES}"

OUTCOMES_NAMED_BY_SUBSTRING = f"""
with recursive {upload_values_ctes("substring_calls")}, {_votes_cte(_DEFAULT_VALUES)} {_OUTCOMES}"""

CLASS_PERCENTAGES = f"with recursive {_UPLOAD_VOTES} select id as upload_id, pop, category, percentage from votes"

RANKED_BREAKDOWN = f"""
with recursive {_UPLOAD_VOTES}
select upload_id, place as display_rank, sample_id, pop, category, percentage_str
from votes join gate on id = upload_id where percentage > 0.01"""

POPULATION_SUMMARY = f"""
with recursive {_UPLOAD_VOTES}
select pop, category, count(*) filter (place = 1) as n_dominant,
       avg(percentage) filter (place = 1) as mean_dominant_pct, avg(percentage) as mean_pct
from classes left join votes using (pop, category) group by pop, category"""

PAYLOADS = f"""
with recursive {_UPLOAD_VOTES}
select upload_id, sample_id, list(category order by pop) as labels, list(percentage order by pop) as percentages,
       list(struct_pack(category, percentage_str) order by place) filter (percentage > 0.01) as display_predictions,
       arg_min(category, place) as dominant_ancestry, arg_min(percentage_str, place) as dominant_percentage_str
from votes join gate on id = upload_id group by upload_id, sample_id"""

UNPHASED_COMPARISON = _comparison_sql(dosage_sql("replace(gt, '|', '/')", "0"))

MODE_FILLED_COMPARISON = _comparison_sql(
    "if(gt is null or value = -1, coalesce(mode_dosage, 0), value)"
)

COHORT_PREDICTIONS = f"with recursive {_COHORT_PREDICTIONS} select * from predictions"

CONFUSION_MATRIX = f"""
with recursive {_COHORT_PREDICTIONS}
select pop, predicted_pop, count(*) as n_samples, count(*) / sum(count(*)) over (partition by pop) as share_of_pop
from predictions where pop is not null group by pop, predicted_pop"""

CLASSIFICATION_REPORT = f"""
with recursive {_COHORT_PREDICTIONS},
judged as materialized (from predictions where pop is not null),
per_class as (
    select label, count(*) filter (pop = predicted_pop) as correct, count(*) filter (pop = label) as n,
           coalesce(correct / nullif(count(*) filter (predicted_pop = label), 0), 0) as p,
           coalesce(correct / nullif(n, 0), 0) as r, coalesce(2 * p * r / nullif(p + r, 0), 0) as f
    from (select *, unnest(list_distinct([pop, predicted_pop])) as label from judged) group by label
)
select * from (
    select 'class' as row_kind, label, p as "precision", r as recall, f as f1, n as support from per_class
    union all select 'macro', 'all', avg(p), avg(r), avg(f), sum(n)::bigint from per_class
    union all select 'weighted', 'all', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::bigint
    from per_class
    union all select 'accuracy', 'all', avg((pop = predicted_pop)::int) as share, share, share, count(*) from judged
)
where exists (from judged)"""
