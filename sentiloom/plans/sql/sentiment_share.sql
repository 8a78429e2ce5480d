-- Positive, negative and neutral from the stored totals, with each slice's share.
with counted as (
    select batch_id, hour,
           coalesce(arg_max_null(n_positive, written_at), 0) as n_positive,
           coalesce(arg_max_null(n_negative, written_at), 0) as n_negative,
           coalesce(arg_max_null(n_neutral, written_at), 0) as n_neutral
    from batch_counts group by batch_id, hour),
t as (select coalesce(sum(n_positive), 0)::bigint as p, coalesce(sum(n_negative), 0)::bigint as n,
             coalesce(sum(n_neutral), 0)::bigint as z from counted)
select 'Positive' as sentiment, p as n, case when p + n + z = 0 then null else p / (p + n + z) end::double as share from t
union all
select 'Negative', n, case when p + n + z = 0 then null else n / (p + n + z) end::double from t
union all
select 'Neutral', z, case when p + n + z = 0 then null else z / (p + n + z) end::double from t
