-- Number of usable training rows.
select count(*)::bigint as n_rows from corpus_train where sentiment in (0, 4)
