-- Positive and negative training labels.
select count(*) filter (where sentiment = 4)::bigint as n_label_positive,
       count(*) filter (where sentiment = 0)::bigint as n_label_negative
from corpus_train where sentiment in (0, 4)
