-- Training label (1.0 for polarity 4, else 0.0) and text of every usable corpus row.
select corpus_id, case when sentiment = 4 then 1.0 else 0.0 end::double as label,
       coalesce(content, '') as content
from corpus_train where sentiment in (0, 4)
