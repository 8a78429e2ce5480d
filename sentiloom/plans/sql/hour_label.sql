-- Chart label of each distinct stored hour, in UTC.
select hour,
       strftime(make_timestamp(hour * 3600000000), '%Y-%m-%d') || ' - ' || (hour % 24)::varchar || ':00 to '
           || ((hour + 1) % 24)::varchar || ':00' as label
from (select distinct hour from batch_counts)
