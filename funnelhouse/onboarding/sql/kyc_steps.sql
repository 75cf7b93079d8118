SELECT * FROM (VALUES
    ('start_kyc', 1), ('phone_verification', 2), ('personal_information', 3),
    ('document_upload', 4), ('document_validation', 5), ('selfie_capture', 6), ('face_match', 7),
    ('address_verification', 8), ('manual_review', 9), ('kyc_approved', 10)
) steps(kyc_step, step_no)
