SELECT * FROM incidents WHERE year(occurred_at) BETWEEN 2011 AND 2019
