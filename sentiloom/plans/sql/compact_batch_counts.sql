-- One row per hour: summed counters of the latest row per (batch_id, hour), and the batch count.
with counted as (
    select batch_id, hour,
           coalesce(arg_max_null(n_total, written_at), 0) as n_total,
           coalesce(arg_max_null(n_positive, written_at), 0) as n_positive,
           coalesce(arg_max_null(n_negative, written_at), 0) as n_negative,
           coalesce(arg_max_null(n_neutral, written_at), 0) as n_neutral
    from batch_counts group by batch_id, hour)
select hour, sum(n_total)::bigint as n_total, sum(n_positive)::bigint as n_positive,
       sum(n_negative)::bigint as n_negative, sum(n_neutral)::bigint as n_neutral,
       count(distinct batch_id)::bigint as n_batches
from counted group by hour
