-- Positive and negative counts of the 12 newest stored hours, oldest first, with chart labels.
with counted as (
    select batch_id, hour,
           coalesce(arg_max_null(n_positive, written_at), 0) as n_positive,
           coalesce(arg_max_null(n_negative, written_at), 0) as n_negative
    from batch_counts group by batch_id, hour),
hourly as (select hour, sum(n_positive)::bigint as n_positive, sum(n_negative)::bigint as n_negative
           from counted group by hour order by hour desc limit 12)
select hour,
       strftime(make_timestamp(hour * 3600000000), '%Y-%m-%d') || ' - ' || (hour % 24)::varchar || ':00 to '
           || ((hour + 1) % 24)::varchar || ':00' as label,
       n_positive, n_negative
from hourly order by hour
