-- The facts that have a value.
-- uses: facts
SELECT * FROM facts WHERE value IS NOT NULL
