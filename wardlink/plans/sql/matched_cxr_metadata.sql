-- The linked images with their study's findings.
-- uses: linked_images
SELECT
    subject_id, hadm_id, study_id, dicom_id, cxr_time, view_position,
    image_path AS cxr_image_path_relative,
    atelectasis, cardiomegaly, consolidation, edema, enlarged_cardiomediastinum, fracture, lung_lesion,
    lung_opacity, no_finding, pleural_effusion, pleural_other, pneumonia, pneumothorax, support_devices
FROM linked_images
