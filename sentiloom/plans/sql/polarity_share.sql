-- Positive against negative from the stored totals, with each one's share.
with counted as (
    select batch_id, hour,
           coalesce(arg_max_null(n_positive, written_at), 0) as n_positive,
           coalesce(arg_max_null(n_negative, written_at), 0) as n_negative
    from batch_counts group by batch_id, hour),
t as (select coalesce(sum(n_positive), 0)::bigint as p, coalesce(sum(n_negative), 0)::bigint as n from counted)
select 'Positive' as sentiment, p as n, case when p + n = 0 then null else p / (p + n) end::double as share from t
union all
select 'Negative', n, case when p + n = 0 then null else n / (p + n) end::double from t
