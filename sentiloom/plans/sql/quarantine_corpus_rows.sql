-- Rows of both corpora the trainer sets aside, with the reason.
select split, corpus_id, sentiment,
       case when sentiment is null then 'null_sentiment' else 'not_binary' end as reason
from (select 'train' as split, corpus_id, sentiment from corpus_train
      union all
      select 'test' as split, corpus_id, sentiment from corpus_test)
where sentiment is null or sentiment not in (0, 4)
