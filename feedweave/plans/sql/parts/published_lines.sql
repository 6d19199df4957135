-- Archived rows as raw topic lines.
select 'news' as topic, concat_ws(',', coalesce(code, ''), coalesce(title, ''), coalesce(text, ''), coalesce(category, ''), coalesce(summary, ''), coalesce(writer, ''), coalesce(time, ''), coalesce(tags, ''), coalesce(link, '')) as value
from (select distinct code, title, text, category, summary, writer, time, tags, link from article_rows)
union all
select 'crypto', concat_ws(chr(9), coalesce(title_fa, ''), coalesce(title_en, ''), coalesce(symbol, ''), coalesce(price_usdt, ''), coalesce(price_irr, ''), coalesce(delta_percentage, ''), coalesce(time, ''))
from (select distinct title_fa, title_en, symbol, price_usdt, price_irr, delta_percentage, time from quote_rows)
