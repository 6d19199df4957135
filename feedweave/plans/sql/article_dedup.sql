-- Distinct nine-field article rows.
select distinct code, title, text, category, summary, writer, time, tags, link from article_rows
