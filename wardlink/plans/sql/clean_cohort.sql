-- The clean stage by itself gives the final labels of the whole build.
-- uses: multimodal_cohort
SELECT * FROM multimodal_cohort
