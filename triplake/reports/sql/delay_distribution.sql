SELECT bucket, count(*) AS trips FROM banded_trips GROUP BY ALL
