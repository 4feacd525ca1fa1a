-- The two overlapping runs, and the scheduled search.
SELECT * FROM (VALUES ('first', DATE '2021-01-01', DATE '2022-07-01'),
                      ('second', DATE '2022-01-01', DATE '2023-01-01'),
                      ('scheduled', DATE '2022-06-01', DATE '2022-06-30')) periods(run, first_day, end_day)
