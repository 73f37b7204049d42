"""A small set of source files in each site's delivery format, written without Spark. All data is synthetic."""

import json

import pyarrow as pa
from pyarrow import parquet

ALPHA_CSV = """\
patient_id,first_name,date_of_birth,sex,admission_dt,discharge_dt
A1,Ada,07/15/1945,female,01/02/2024,01/09/2024
A1,Resent,07/15/1945,female,01/02/2024,01/09/2024
A2,"Bo, Jr.",02/01/2020,N/A,,
"""

DIAGNOSES_CSV = """\
diagnosis_id,patient_id,icd10_code,diagnosis_date,notes,ward.no
D1,A2,e119,2024-01-03,"said ""fine"",
then left \\",7
D2,G1,I10,03-01-2024,NA,8
"""

NOTES_CSV = """\
note_id,patient_id,note_category,expected_category,note_date
N1,A1,Admitting note,Admission,2024-01-02
N2,B1,D/C letter,Discharge,2024-01-09
"""

BETA_PATIENTS = [
    {
        "patientID": "B1",
        "name": {"given": "Cy", "family": None},
        "birthDate": "29-05-1980",
        "gender": "M",
    },
    {"patientID": "B2", "name": None, "encounter": {"facility": "East"}},
]

# Unexpected fields whose names collide with names used by Spark or this library.
EDGE_CASE_FIELD_NAMES = [
    "_rank",
    "_known",
    "_key_hash",
    "_metadata",
    "file",
    "record",
    "row",
    "id",
    "unit",
    "next",
    "a.b `c`",
]
EDGE_CASE_FIELD_NAMES += [
    "load",
    "_file",
    "_key",
    "_held",
    "added",
    "_serial",
    "_withdrawn",
    "file_no",
    "key",
    "old",
]

MEDICATIONS = [
    {
        "medication_id": key,
        "patient_id": "A1",
        "medication_name": "Examplol",
        "dosage": 40,
        "status": "active",
    }
    | {"start_date": start, "end_date": "2024-02-01", "orphan_record": "odd"}
    | dict.fromkeys(EDGE_CASE_FIELD_NAMES, "odd")
    for key, start in [("M1", "2024-01-02"), ("M2", "2024-01-20")]
]

LAB_RESULTS = {
    "lab_result_id": ["L1", "L2", "L2", "L3"],
    "patient_ref": ["A1", "A1", "A1", "G1"],
    "test_name": ["HbA1c", "hba1c", "hba1c", "a/b 100%"],
    "test_value": [6.5, 15.0, 1.0, -1.0],
    "collection_date": ["2024-01-03", "2024-01-04", "2024-01-04", None],
} | dict.fromkeys(EDGE_CASE_FIELD_NAMES, ["odd"] * 4)

VARIANTS = {
    "variant_id": ["V1", "V2", "V3"],
    "patient_ref": ["A1", "A1", "G1"],
    "gene": ["G1", "G1", "G2"],
    "chromosome": ["chr2", "chr1", "chr2"],
    "position": [100, 200, 100],
    "ref_allele": ["G"] * 3,
    "alt_allele": ["T"] * 3,
    "allele_frequency": [0.5] * 3,
    "read_depth": [30, 5, 30],
    "clinical_significance": ["Pathogenic"] * 3,
    "sample_date": ["2024-01-05"] * 3,
}

LAB_RANGES = {
    "hba1c": {
        "unit": "%",
        "normal_low": 4,
        "normal_high": 5.6,
        "critical_low": 3,
        "critical_high": 14.0,
    }
}
GENES = {
    "G1": {
        "full_name": "Gene one",
        "associated_cancers": ["Some tumour"],
        "chromosome": "chr1",
    }
}
CHAPTERS_CSV = 'code_range,chapter_name\nE00-E89,"Glands, and such"\nI00-I99,Heart\n'


def write_source_files(output_dir):
    (output_dir / "reference").mkdir(parents=True)
    text_files = {
        "_control.txt": "seven feeds",
        "site_alpha_patients.csv": ALPHA_CSV,
        "diagnoses_icd10.csv": DIAGNOSES_CSV,
        "clinical_notes_metadata.csv": NOTES_CSV,
        "site_beta_patients.json": json.dumps(BETA_PATIENTS, indent=2),
        "medications_log.json": json.dumps(MEDICATIONS),
        "reference/lab_test_ranges.json": json.dumps(LAB_RANGES, indent=2),
        "reference/gene_reference.json": json.dumps(GENES),
        "reference/icd10_chapters.csv": CHAPTERS_CSV,
    }
    for name, text in text_files.items():
        (output_dir / name).write_text(text)
    parquet.write_table(
        pa.table(LAB_RESULTS), output_dir / "site_gamma_lab_results.parquet"
    )
    parquet.write_table(pa.table(VARIANTS), output_dir / "genomics_variants.parquet")
    return output_dir
