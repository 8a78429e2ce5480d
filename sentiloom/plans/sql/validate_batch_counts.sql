-- Counter rows failing a check, with the first failed check.
select batch_id, hour, written_at,
       case when n_total is null or n_positive is null or n_negative is null or n_neutral is null
                then 'missing_counter'
            when n_total < 0 or n_positive < 0 or n_negative < 0 or n_neutral < 0 then 'negative_counter'
            else 'sum_mismatch' end as reason
from batch_counts
where n_total is null or n_positive is null or n_negative is null or n_neutral is null
   or n_total < 0 or n_positive < 0 or n_negative < 0 or n_neutral < 0
   or n_total != n_positive + n_negative + n_neutral
