-- All-time totals: per (batch_id, hour) the latest written row, null counters as zero.
with counted as (
    select batch_id, hour,
           coalesce(arg_max_null(n_total, written_at), 0) as n_total,
           coalesce(arg_max_null(n_positive, written_at), 0) as n_positive,
           coalesce(arg_max_null(n_negative, written_at), 0) as n_negative,
           coalesce(arg_max_null(n_neutral, written_at), 0) as n_neutral
    from batch_counts group by batch_id, hour)
select coalesce(sum(n_total), 0)::bigint as n_total, coalesce(sum(n_positive), 0)::bigint as n_positive,
       coalesce(sum(n_negative), 0)::bigint as n_negative, coalesce(sum(n_neutral), 0)::bigint as n_neutral
from counted
