"""Analyses as composable DataFrame-to-DataFrame functions.

* ``nested``    - selecting, flattening and exploding nested records.
* ``filters``   - row filters.
* ``profiling`` - distinct counts, column statistics and leaf profiles.
* ``market``    - catalog-wide figures, rankings and previews.
* ``genres``    - genre tokens and per-token measures (exact or substring).
* ``insights``  - release trends, prices, languages, ages, publishers.
* ``sales``     - invoice lines matched to catalog titles.
* ``quality``   - validation rules and de-duplication.
* ``sketches``  - bounded-error estimates in one pass.
* ``baskets``   - genre co-occurrence and frequent genre sets.
* ``history``   - merging re-scraped versions and tracking price changes.
* ``sequences`` - previous row and running totals per key, split across tasks for hot keys.
* ``models``    - popularity, sales and segment models.
"""
