-- Stored totals and the counters of the newest stored hour.
with counted as (
    select batch_id, hour,
           coalesce(arg_max_null(n_total, written_at), 0) as n_total,
           coalesce(arg_max_null(n_positive, written_at), 0) as n_positive,
           coalesce(arg_max_null(n_negative, written_at), 0) as n_negative,
           coalesce(arg_max_null(n_neutral, written_at), 0) as n_neutral
    from batch_counts group by batch_id, hour),
newest as (select max(hour) as h from batch_counts)
select 'total' as scope, null::bigint as hour,
       coalesce(sum(n_total), 0)::bigint as n_total, coalesce(sum(n_positive), 0)::bigint as n_positive,
       coalesce(sum(n_negative), 0)::bigint as n_negative, coalesce(sum(n_neutral), 0)::bigint as n_neutral
from counted
union all
select 'hour', (select h from newest),
       coalesce(sum(n_total), 0)::bigint, coalesce(sum(n_positive), 0)::bigint,
       coalesce(sum(n_negative), 0)::bigint, coalesce(sum(n_neutral), 0)::bigint
from counted where hour = (select h from newest)
